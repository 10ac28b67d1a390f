SELECT * EXCLUDE (reason)
FROM judged_applications
WHERE reason IS NULL OR reason IN ('already_registered', 'duplicate')
