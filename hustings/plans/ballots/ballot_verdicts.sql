SELECT * EXCLUDE (received_at)
FROM judged_ballots
