WITH latest AS (
    SELECT voter_id, arg_max(change_kind, seq) AS kind
    FROM roll_changes
    WHERE change_kind IN ('insert', 'delete')
    GROUP BY 1
)
SELECT
    candidate_id,
    coalesce(sum(vote), 0)::BIGINT AS votes_before,
    count(*) FILTER (kind = 'delete') AS voided_rows,
    coalesce(sum(vote) FILTER (kind IS DISTINCT FROM 'delete'), 0)::BIGINT AS votes_after
FROM votes LEFT JOIN latest USING (voter_id)
GROUP BY 1
