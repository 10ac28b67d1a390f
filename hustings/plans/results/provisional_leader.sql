SELECT candidate_id, candidate_name, party_affiliation, photo_url, sum(vote)::BIGINT AS total_votes
FROM provisional_votes
GROUP BY 1, 2, 3, 4
ORDER BY total_votes DESC NULLS LAST, candidate_id
LIMIT 1
