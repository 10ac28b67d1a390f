SELECT
    (voting_time AT TIME ZONE 'UTC')::DATE AS voting_date,
    hour(voting_time AT TIME ZONE 'UTC')::INT AS voting_hour,
    count(*) AS messages,
    count(DISTINCT voter_id) AS voters,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM decoded_votes
WHERE reason IS NULL
GROUP BY 1, 2
