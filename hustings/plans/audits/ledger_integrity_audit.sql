WITH checked AS (
    SELECT
        votes.voter_id,
        unnest([
            CASE WHEN voters.voter_id IS NULL THEN 'unknown_voter' END,
            CASE WHEN candidates.candidate_id IS NULL THEN 'unknown_candidate' END,
            CASE WHEN vote IS DISTINCT FROM 1 THEN 'odd_vote' END,
            CASE WHEN voting_time IS NULL THEN 'no_time' END,
            CASE WHEN strftime(voting_time AT TIME ZONE 'UTC', '%Y%m%d')::INT
                < strftime(date_of_birth, '%Y%m%d')::INT + 180000 THEN 'under_age' END
        ]) AS finding,
        votes.candidate_id
    FROM votes LEFT JOIN voters USING (voter_id) LEFT JOIN candidates USING (candidate_id)
)
SELECT * FROM checked WHERE finding IS NOT NULL
