SELECT address_state AS state, count(*) AS total_votes
FROM decoded_votes
WHERE reason IS NULL
GROUP BY 1
