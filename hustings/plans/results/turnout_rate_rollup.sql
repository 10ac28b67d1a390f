SELECT
    CASE grouping(address_country, address_state, address_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    address_country, address_state, address_city,
    count(*) AS registered,
    count(candidate_id) AS voted,
    voted / registered AS turnout_rate
FROM voters LEFT JOIN votes USING (voter_id)
GROUP BY ROLLUP (address_country, address_state, address_city)
HAVING registered > 0
