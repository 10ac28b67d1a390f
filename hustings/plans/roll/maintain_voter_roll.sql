-- A voter's final row starts from the first insert after their last delete, the roll counting as the earliest
-- insert of all, and takes every later update.
WITH log AS (
    SELECT *, 'insert' AS change_kind, (-9223372036854775807 - 1) AS seq FROM voters
    UNION ALL BY NAME
    SELECT * EXCLUDE (requested_at)
    FROM roll_changes
    WHERE voter_id IS NOT NULL AND greatest(
        length(voter_id), length(voter_name), length(gender), length(nationality),
        length(registration_number), length(address_street), length(address_city), length(address_state),
        length(address_country), length(address_postcode), length(email), length(phone_number)
    ) <= 255
),
after_last_delete AS (
    SELECT *
    FROM log
    QUALIFY coalesce(seq > max(seq) FILTER (change_kind = 'delete') OVER (PARTITION BY voter_id), true)
),
with_start AS (
    SELECT *, min(seq) FILTER (change_kind = 'insert') OVER (PARTITION BY voter_id) AS start
    FROM after_last_delete
)
SELECT voter_id, arg_max(COLUMNS(* EXCLUDE (voter_id, change_kind, seq, start)), seq)
FROM with_start
WHERE seq = start OR (seq > start AND change_kind = 'update')
GROUP BY voter_id
