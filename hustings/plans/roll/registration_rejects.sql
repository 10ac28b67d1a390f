SELECT seq, voter_id, reason
FROM judged_applications
WHERE reason IS NOT NULL
