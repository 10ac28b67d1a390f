WITH timed AS (SELECT * FROM votes JOIN candidates USING (candidate_id) WHERE voting_time IS NOT NULL),
grid AS (
    SELECT unnest((SELECT list(DISTINCT voting_time) FROM timed)) AS voting_time, candidate_id FROM candidates
),
totals AS (
    SELECT
        voting_time, candidate_id,
        (sum(coalesce(sum(vote), 0)) OVER (PARTITION BY candidate_id ORDER BY voting_time))::BIGINT AS total
    FROM grid LEFT JOIN timed USING (voting_time, candidate_id)
    GROUP BY 1, 2
),
leaders AS (
    SELECT voting_time, candidate_id AS leader_id, total AS leader_votes
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY voting_time ORDER BY total DESC, candidate_id) = 1
)
SELECT *, lag(leader_id) OVER (ORDER BY voting_time) AS previous_leader_id
FROM leaders
QUALIFY leader_id IS DISTINCT FROM previous_leader_id
