WITH usable AS (
    SELECT date_trunc('hour', published_at) AS published_hour, candidate_id, total_votes
    FROM decoded_tallies
    WHERE reason IS NULL AND candidate_id IS NOT NULL AND total_votes IS NOT NULL
),
shown AS (
    SELECT hour_start, candidate_id, max(total_votes) AS total_votes
    FROM (SELECT DISTINCT published_hour AS hour_start FROM usable) JOIN usable ON published_hour <= hour_start
    GROUP BY 1, 2
)
SELECT
    *,
    total_votes - lag(total_votes, 1, 0) OVER (PARTITION BY candidate_id ORDER BY hour_start) AS gain,
    row_number() OVER (PARTITION BY hour_start ORDER BY total_votes DESC, candidate_id) = 1 AS is_leader
FROM shown
