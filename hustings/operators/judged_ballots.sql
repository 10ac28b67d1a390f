-- Every distinct ballot with its verdict.
WITH checked AS (
    SELECT DISTINCT seq, voter_id, candidate_id, received_at, CASE
        WHEN voter_id IS NULL OR candidate_id IS NULL THEN 'missing_id'
        WHEN length(voter_id) > 255 OR length(candidate_id) > 255 THEN 'too_long'
        WHEN voter_id NOT IN (SELECT voter_id FROM voters) THEN 'unknown_voter'
        WHEN candidate_id NOT IN (SELECT candidate_id FROM candidates) THEN 'unknown_candidate'
        WHEN voter_id IN (SELECT voter_id FROM votes) THEN 'already_voted'
    END AS broken_rule
    FROM ballots
),
ranked AS (
    SELECT *, CASE WHEN broken_rule IS NULL THEN min(seq) OVER alike END AS standing_seq
    FROM checked
    WINDOW alike AS (PARTITION BY voter_id, broken_rule)
)
SELECT
    seq, voter_id, candidate_id, received_at,
    coalesce(broken_rule, CASE WHEN seq = standing_seq THEN 'accepted' ELSE 'second_vote' END) AS verdict,
    standing_seq
FROM ranked
