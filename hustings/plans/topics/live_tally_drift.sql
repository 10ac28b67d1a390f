WITH entries AS (
    SELECT voter_id, candidate_id, coalesce(vote, 0)::BIGINT AS vote, true AS in_ledger FROM votes
    UNION ALL
    SELECT voter_id, candidate_id, coalesce(vote, 0), false FROM decoded_votes WHERE reason IS NULL
),
marked AS (
    SELECT *, count(DISTINCT in_ledger) OVER (PARTITION BY voter_id, candidate_id) = 2 AS on_both_sides
    FROM entries
)
SELECT
    candidate_id,
    sum(vote * in_ledger::INT)::BIGINT AS ledger_votes,
    sum(vote * (in_ledger AND NOT on_both_sides)::INT)::BIGINT AS unpublished,
    sum(vote * (NOT in_ledger AND NOT on_both_sides)::INT)::BIGINT AS unrecorded,
    sum(vote * on_both_sides::INT * CASE WHEN in_ledger THEN -1 ELSE 1 END)::BIGINT AS surplus,
    sum(vote * (NOT in_ledger)::INT)::BIGINT AS live_votes
FROM marked
GROUP BY 1
