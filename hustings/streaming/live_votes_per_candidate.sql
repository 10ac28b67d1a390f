SELECT candidate_id, candidate_name, party_affiliation, photo_url, sum(vote)::BIGINT AS total_votes
FROM decoded_votes
WHERE reason IS NULL
GROUP BY 1, 2, 3, 4
