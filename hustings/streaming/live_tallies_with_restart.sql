SELECT
    'candidate' AS tally, candidate_id, candidate_name, party_affiliation, photo_url, NULL::VARCHAR AS state,
    sum(vote)::BIGINT AS total_votes
FROM decoded_votes
WHERE reason IS NULL
GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 'state', NULL, NULL, NULL, NULL, address_state, count(*)
FROM decoded_votes
WHERE reason IS NULL
GROUP BY address_state
