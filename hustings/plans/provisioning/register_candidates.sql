SELECT * EXCLUDE (seq)
FROM candidate_pool
ORDER BY seq
LIMIT 3
