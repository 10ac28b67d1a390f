SELECT * EXCLUDE (seq, reason)
FROM judged_applications
WHERE reason IS NULL
