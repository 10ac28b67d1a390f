WITH windows AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, voting_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        address_state AS state
    FROM decoded_votes
    WHERE reason IS NULL AND voting_time IS NOT NULL
)
SELECT window_start, state, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_votes
FROM windows
GROUP BY 1, 2
