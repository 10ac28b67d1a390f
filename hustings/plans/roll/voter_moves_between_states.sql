WITH steps AS (
    SELECT
        voter_id,
        lag(address_state) OVER (PARTITION BY voter_id ORDER BY seq) AS from_state,
        address_state AS to_state
    FROM decoded_voters
    WHERE reason IS NULL AND voter_id IS NOT NULL AND address_state IS NOT NULL
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT voter_id) AS voters
FROM steps
WHERE from_state <> to_state
GROUP BY 1, 2
