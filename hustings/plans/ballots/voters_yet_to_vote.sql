SELECT
    voter_id, voter_name, address_state, email,
    count(DISTINCT seq) AS ballots_sent,
    CASE
        WHEN count(seq) = 0 THEN 'no_ballot'
        WHEN count(candidates.candidate_id) > 0 THEN 'waiting'
        ELSE 'needs_correction'
    END AS status,
    max(received_at) AS last_received_at
FROM (SELECT * FROM voters ANTI JOIN votes USING (voter_id))
LEFT JOIN ballots USING (voter_id)
LEFT JOIN candidates ON candidates.candidate_id = ballots.candidate_id
GROUP BY 1, 2, 3, 4
