SELECT * EXCLUDE (payload, published_at, doc, reason)
FROM decoded_votes
WHERE reason IS NULL
