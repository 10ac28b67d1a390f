SELECT
    voter_id, address_state,
    (row_number() OVER (PARTITION BY address_state ORDER BY sha256('42:' || voter_id), voter_id))::INT AS draw,
    sha256('42:' || voter_id) AS ticket,
    candidate_id,
    count(*) OVER (PARTITION BY address_state) AS state_rows
FROM votes JOIN voters USING (voter_id)
QUALIFY draw <= 20
