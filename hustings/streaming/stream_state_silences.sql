WITH moments AS (
    SELECT DISTINCT address_state AS state, published_at
    FROM decoded_votes
    WHERE reason IS NULL AND address_state IS NOT NULL
)
SELECT
    state,
    published_at AS silent_from,
    lead(published_at) OVER (PARTITION BY state ORDER BY published_at) AS silent_until
FROM moments
QUALIFY coalesce(silent_until, max(published_at) OVER ()) > silent_from + INTERVAL 30 MINUTES
