WITH standing AS (
    SELECT voter_name, max(seq) AS applied_seq, arg_max(registered_age, seq) AS new_age
    FROM roll_changes
    WHERE change_kind = 'update' AND voter_id IS NULL AND registered_age IS NOT NULL
    GROUP BY 1
),
reached AS (
    SELECT min(voter_id) AS voter_id, applied_seq, new_age
    FROM voters JOIN standing USING (voter_name)
    GROUP BY applied_seq, new_age
)
SELECT voter_id, voter_name, coalesce(new_age, registered_age) AS registered_age, applied_seq
FROM voters LEFT JOIN reached USING (voter_id)
