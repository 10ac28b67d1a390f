SELECT
    seq, voters.*, candidates.*,
    date_trunc('second', coalesce(voting_time, received_at)) AS voting_time,
    coalesce(vote, 1) AS vote
FROM (SELECT DISTINCT * FROM ballots) JOIN voters USING (voter_id) JOIN candidates USING (candidate_id)
