WITH usable AS (
    SELECT
        voter_id, seq, candidate_id,
        first_value(seq) OVER arrival AS first_seq,
        first_value(candidate_id) OVER arrival AS first_candidate_id
    FROM decoded_votes
    WHERE reason IS NULL AND voter_id IS NOT NULL AND candidate_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY voter_id ORDER BY seq)
)
SELECT voter_id, first_seq, first_candidate_id, seq AS conflict_seq, candidate_id AS conflict_candidate_id
FROM usable
WHERE candidate_id <> first_candidate_id
QUALIFY seq = min(seq) OVER (PARTITION BY voter_id)
