-- The valid rows of the ledger and the ballots that would join them, with their voter and candidate.
WITH waiting AS (
    SELECT voter_id, candidate_id, coalesce(vote, 1) AS vote
    FROM ballots SEMI JOIN candidates USING (candidate_id) ANTI JOIN votes USING (voter_id)
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY seq) = 1
)
SELECT *
FROM (SELECT voter_id, candidate_id, vote FROM votes UNION ALL SELECT * FROM waiting)
JOIN voters USING (voter_id)
JOIN candidates USING (candidate_id)
