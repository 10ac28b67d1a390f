WITH first_votes AS (
    SELECT candidate_id, vote
    FROM decoded_votes
    WHERE reason IS NULL AND voter_id IS NOT NULL AND candidate_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY voter_id)
)
SELECT candidate_id, count(*) AS voters, coalesce(sum(vote), 0)::BIGINT AS total_votes
FROM first_votes
GROUP BY 1
