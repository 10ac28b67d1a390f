SELECT
    date_trunc('minute', voting_time) AS minute_start,
    candidate_id,
    count(*) AS messages,
    coalesce(sum(vote), 0)::BIGINT AS total_votes
FROM decoded_votes
WHERE reason IS NULL AND voting_time IS NOT NULL
GROUP BY 1, 2
