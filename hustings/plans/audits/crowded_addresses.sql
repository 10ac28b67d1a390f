WITH residents AS (
    SELECT
        voter_id,
        registered_age,
        lower(trim(address_street, ' ')) AS address_street,
        lower(trim(address_city, ' ')) AS address_city,
        lower(trim(address_postcode, ' ')) AS address_postcode
    FROM voters
)
SELECT
    address_street, address_city, address_postcode,
    count(*) AS registered,
    count(candidate_id) AS voted,
    count(*) FILTER (registered_age = 0) AS newly_registered
FROM residents LEFT JOIN votes USING (voter_id)
WHERE address_street <> '' AND address_city <> '' AND address_postcode <> ''
GROUP BY 1, 2, 3
HAVING count(*) >= 10
