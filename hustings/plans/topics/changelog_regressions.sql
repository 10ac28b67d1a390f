SELECT
    seq, candidate_id, published_at, total_votes,
    max(total_votes) OVER (PARTITION BY candidate_id ORDER BY seq) AS previous_high,
    previous_high - total_votes AS shortfall
FROM decoded_tallies
WHERE reason IS NULL AND candidate_id IS NOT NULL AND total_votes IS NOT NULL
QUALIFY shortfall > 0
