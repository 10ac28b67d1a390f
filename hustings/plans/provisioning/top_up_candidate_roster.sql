SELECT *, false AS added FROM candidates
UNION ALL
SELECT * EXCLUDE (seq), true
FROM candidate_pool ANTI JOIN candidates USING (candidate_id)
QUALIFY row_number() OVER (ORDER BY seq) <= 20 - (SELECT count(*) FROM candidates)
