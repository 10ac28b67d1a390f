WITH cities AS (
    SELECT
        address_state, address_city,
        count(*) AS n,
        count(candidate_id) AS v,
        sum(n) OVER (PARTITION BY address_state) - n AS m,
        sum(v) OVER (PARTITION BY address_state) - v AS w,
        (v + w) / (n + m) AS p
    FROM voters LEFT JOIN votes USING (voter_id)
    WHERE address_state IS NOT NULL AND address_city IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    address_state, address_city, n AS registered, v AS voted,
    CASE WHEN m > 0 AND p > 0 AND p < 1 THEN (v / n - w / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z_score,
    coalesce(round(abs(z_score), 6) >= 3, false) AS outlier
FROM cities
