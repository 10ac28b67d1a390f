WITH totals AS (
    SELECT address_state, candidate_id, candidate_name, coalesce(sum(vote), 0)::BIGINT AS total
    FROM votes JOIN voters USING (voter_id) JOIN candidates USING (candidate_id)
    GROUP BY 1, 2, 3
)
SELECT
    address_state,
    candidate_id AS winner_id,
    candidate_name AS winner_name,
    total AS winner_votes,
    lead(candidate_id) OVER ranking AS runner_up_id,
    lead(total) OVER ranking AS runner_up_votes,
    total - coalesce(runner_up_votes, 0) AS margin
FROM totals
WINDOW ranking AS (PARTITION BY address_state ORDER BY total DESC, candidate_id)
QUALIFY row_number() OVER ranking = 1
