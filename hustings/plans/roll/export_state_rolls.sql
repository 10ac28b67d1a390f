SELECT
    address_state,
    count(*) AS registered,
    count(DISTINCT address_city) AS cities,
    min(voter_id) AS first_voter_id,
    max(voter_id) AS last_voter_id
FROM voters
GROUP BY 1
