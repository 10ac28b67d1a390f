WITH totals AS (
    SELECT state, coalesce(total_votes, count) AS total_votes, seq, published_at
    FROM decoded_turnout
    WHERE reason IS NULL
)
SELECT *
FROM totals
WHERE total_votes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state ORDER BY total_votes DESC, seq) = 1
