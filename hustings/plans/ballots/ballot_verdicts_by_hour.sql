SELECT
    date_trunc('hour', received_at) AS hour_start,
    verdict,
    count(*) AS ballots,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM judged_ballots
GROUP BY 1, 2
