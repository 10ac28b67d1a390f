SELECT voter_id, candidate_id, voting_time, coalesce(vote, 1) AS vote
FROM decoded_votes
WHERE reason IS NULL AND length(voter_id) <= 255 AND length(candidate_id) <= 255
QUALIFY seq = min(seq) OVER (PARTITION BY voter_id)
