-- The voter topic as typed columns, with the reason why a message is unreadable.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM voter_messages),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts)
SELECT
    seq, payload, published_at, doc,
    doc ->> 'voter_id' AS voter_id,
    doc ->> 'voter_name' AS voter_name,
    doc ->> 'date_of_birth' AS date_of_birth,
    doc ->> 'gender' AS gender,
    doc ->> 'nationality' AS nationality,
    doc ->> 'registration_number' AS registration_number,
    doc ->> 'address_street' AS address_street,
    doc ->> 'address_city' AS address_city,
    doc ->> 'address_state' AS address_state,
    doc ->> 'address_country' AS address_country,
    doc ->> 'address_postcode' AS address_postcode,
    doc ->> 'email' AS email,
    doc ->> 'phone_number' AS phone_number,
    doc ->> 'picture' AS picture,
    try_cast(doc ->> 'registered_age' AS INT) AS registered_age,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN (doc ->> 'registered_age') IS NOT NULL AND NOT (json_type(doc, 'registered_age') LIKE '%INT'
                AND try_cast(doc ->> 'registered_age' AS INT) IS NOT NULL) THEN 'wrong_type'
    END AS reason
FROM objects
