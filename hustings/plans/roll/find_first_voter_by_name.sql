WITH matches AS (SELECT voter_name, count(*) AS namesakes, min(voter_id) AS first_id FROM voters GROUP BY 1)
SELECT
    request.seq, request.voter_name, coalesce(namesakes, 0) AS match_count,
    voters.voter_id, voters.date_of_birth, voters.registered_age
FROM roll_changes AS request
LEFT JOIN matches USING (voter_name)
LEFT JOIN voters ON voters.voter_id = first_id
WHERE request.voter_id IS NULL AND request.voter_name IS NOT NULL
