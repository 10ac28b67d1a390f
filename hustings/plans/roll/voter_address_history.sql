WITH messages AS (
    SELECT *, [address_street, address_city, address_state, address_country, address_postcode] AS address
    FROM decoded_voters
    WHERE reason IS NULL AND voter_id IS NOT NULL
),
marked AS (
    SELECT *, address IS DISTINCT FROM lag(address) OVER (PARTITION BY voter_id ORDER BY seq) AS moved
    FROM messages
),
numbered AS (SELECT *, (sum(moved::INT) OVER (PARTITION BY voter_id ORDER BY seq))::INT AS version FROM marked)
SELECT
    voter_id, version, address_street, address_city, address_state, address_country, address_postcode,
    arg_min(published_at, seq) AS valid_from,
    lead(valid_from) OVER (PARTITION BY voter_id ORDER BY version) AS valid_to,
    count(*) AS messages
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7
