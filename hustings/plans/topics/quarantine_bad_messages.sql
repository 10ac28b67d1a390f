SELECT topic, seq, reason, octet_length(payload) AS payload_bytes
FROM (
    SELECT 'voter_messages' AS topic, seq, reason, payload FROM decoded_voters
    UNION ALL
    SELECT 'vote_messages', seq, reason, payload FROM decoded_votes
    UNION ALL
    SELECT 'tally_messages', seq, reason, payload FROM decoded_tallies
    UNION ALL
    SELECT 'turnout_messages', seq, reason, payload FROM decoded_turnout
)
WHERE reason IS NOT NULL
