SELECT candidate_id, candidate_name, party_affiliation, photo_url, total_votes, seq
FROM decoded_tallies
WHERE reason IS NULL AND candidate_id IS NOT NULL AND total_votes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY total_votes DESC, seq) = 1
