WITH leader AS (
    SELECT candidate_id, candidate_name, party_affiliation, photo_url, total_votes
    FROM decoded_tallies
    WHERE reason IS NULL AND candidate_id IS NOT NULL AND total_votes IS NOT NULL
    ORDER BY total_votes DESC, candidate_id, seq
    LIMIT 1
)
SELECT
    (SELECT count(*) FROM voters) AS total_voters,
    (SELECT count(*) FROM candidates) AS total_candidates,
    max(COLUMNS(*))
FROM leader
