SELECT
    voter_id,
    voter_id IN (SELECT voter_id FROM voters) AS registered,
    count(DISTINCT seq) AS ballots_sent,
    count(DISTINCT candidate_id) AS candidates_named,
    first(candidate_id ORDER BY seq) AS first_candidate_id,
    last(candidate_id ORDER BY seq) AS last_candidate_id,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM ballots
WHERE voter_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT seq) > 1
