WITH lags AS (
    SELECT address_state AS state, (max(epoch(voting_time)) OVER (ORDER BY seq) - epoch(voting_time)) AS seconds
    FROM decoded_votes
    WHERE reason IS NULL AND voting_time IS NOT NULL
)
SELECT
    state,
    count(*) AS messages,
    count(*) FILTER (seconds > 0) AS out_of_order,
    count(*) FILTER (seconds > 60) AS late,
    max(seconds)::BIGINT AS max_lag_seconds
FROM lags
GROUP BY 1
