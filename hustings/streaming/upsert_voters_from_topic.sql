WITH latest AS (
    SELECT * EXCLUDE (payload, published_at, doc, reason)
        REPLACE (try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d') AS DATE) AS date_of_birth)
    FROM decoded_voters
    WHERE reason IS NULL AND voter_id IS NOT NULL AND greatest(
        length(voter_id), length(voter_name), length(gender), length(nationality),
        length(registration_number), length(address_street), length(address_city), length(address_state),
        length(address_country), length(address_postcode), length(email), length(phone_number)
    ) <= 255
    QUALIFY seq = max(seq) OVER (PARTITION BY voter_id)
)
SELECT * FROM voters ANTI JOIN latest USING (voter_id)
UNION ALL BY NAME
SELECT * FROM latest
