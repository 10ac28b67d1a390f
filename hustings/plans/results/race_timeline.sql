WITH timed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, voting_time) AS slot_start, candidate_id, vote
    FROM votes JOIN candidates USING (candidate_id)
    WHERE voting_time IS NOT NULL
),
grid AS (SELECT unnest((SELECT list(DISTINCT slot_start) FROM timed)) AS slot_start, candidate_id FROM candidates),
totals AS (
    SELECT
        slot_start, candidate_id,
        coalesce(sum(vote), 0)::BIGINT AS slot_votes,
        (sum(slot_votes) OVER (PARTITION BY candidate_id ORDER BY slot_start))::BIGINT AS running_total
    FROM grid LEFT JOIN timed USING (slot_start, candidate_id)
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY slot_start ORDER BY running_total DESC, candidate_id))::INT AS place
FROM totals
