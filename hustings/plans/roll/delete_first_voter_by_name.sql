WITH quotas AS (
    SELECT voter_name, count(*) AS requests
    FROM roll_changes
    WHERE change_kind = 'delete' AND voter_id IS NULL
    GROUP BY 1
)
SELECT voter_id, voter_name, address_state
FROM voters LEFT JOIN quotas USING (voter_name)
QUALIFY row_number() OVER (PARTITION BY voter_name ORDER BY voter_id) > coalesce(requests, 0)
