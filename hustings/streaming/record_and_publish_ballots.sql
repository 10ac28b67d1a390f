SELECT *, NULL::BIGINT AS seq FROM votes
UNION ALL
SELECT voter_id, candidate_id, date_trunc('second', coalesce(voting_time, received_at)), coalesce(vote, 1), seq
FROM ballots
SEMI JOIN voters USING (voter_id)
SEMI JOIN candidates USING (candidate_id)
ANTI JOIN votes USING (voter_id)
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY seq) = 1
