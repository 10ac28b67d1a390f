WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER in_time + INTERVAL 5 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM ballots WHERE voter_id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY voter_id ORDER BY received_at, seq)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY voter_id ORDER BY received_at) AS burst FROM marked)
SELECT
    voter_id,
    min(received_at) AS burst_start,
    max(received_at) AS burst_end,
    count(*) AS ballots_sent,
    count(DISTINCT candidate_id) AS candidates_named
FROM numbered
GROUP BY voter_id, burst
HAVING count(*) >= 3
