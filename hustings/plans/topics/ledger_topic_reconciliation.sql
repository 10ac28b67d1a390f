WITH topic AS (SELECT * FROM decoded_votes WHERE reason IS NULL AND voter_id IS NOT NULL)
SELECT
    voter_id,
    CASE
        WHEN count(seq) = 0 THEN 'unpublished'
        WHEN count(votes.candidate_id) = 0 THEN 'unrecorded'
        WHEN bool_or(
            topic.candidate_id IS DISTINCT FROM votes.candidate_id
            OR topic.voting_time IS DISTINCT FROM votes.voting_time
            OR topic.vote IS DISTINCT FROM votes.vote
        ) THEN 'mismatch'
        WHEN count(seq) > 1 THEN 'repeated'
    END AS status,
    count(seq) AS messages,
    min(votes.candidate_id) AS ledger_candidate_id,
    first(topic.candidate_id ORDER BY seq) AS topic_candidate_id
FROM votes FULL JOIN topic USING (voter_id)
GROUP BY 1
HAVING status IS NOT NULL
