SELECT address_state AS state, count(*) AS total_votes
FROM provisional_votes
GROUP BY 1
