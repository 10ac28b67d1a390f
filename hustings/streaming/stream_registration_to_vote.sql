SELECT
    voter.seq AS voter_seq,
    vote.seq AS vote_seq,
    voter.voter_id,
    vote.candidate_id,
    (epoch_us(vote.published_at) - epoch_us(voter.published_at)) // 1000000 AS wait_seconds
FROM (SELECT * FROM decoded_voters WHERE reason IS NULL AND voter_id IS NOT NULL) AS voter
LEFT JOIN (SELECT * FROM decoded_votes WHERE reason IS NULL) AS vote
    ON vote.voter_id = voter.voter_id
    AND vote.published_at BETWEEN voter.published_at AND voter.published_at + INTERVAL 24 HOURS
