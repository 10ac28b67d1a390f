-- The vote topic as typed columns, with the reason why a message is unreadable.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM vote_messages),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts)
SELECT
    seq, payload, published_at, doc,
    doc ->> 'voter_id' AS voter_id,
    doc ->> 'voter_name' AS voter_name,
    doc ->> 'date_of_birth' AS date_of_birth,
    doc ->> 'gender' AS gender,
    doc ->> 'nationality' AS nationality,
    doc ->> 'registration_number' AS registration_number,
    coalesce(doc ->> '$.address.street', doc ->> 'address_street') AS address_street,
    coalesce(doc ->> '$.address.city', doc ->> 'address_city') AS address_city,
    coalesce(doc ->> '$.address.state', doc ->> 'address_state') AS address_state,
    coalesce(doc ->> '$.address.country', doc ->> 'address_country') AS address_country,
    coalesce(doc ->> '$.address.postcode', doc ->> 'address_postcode') AS address_postcode,
    doc ->> 'email' AS email,
    doc ->> 'phone_number' AS phone_number,
    doc ->> 'picture' AS picture,
    try_cast(doc ->> 'registered_age' AS INT) AS registered_age,
    doc ->> 'candidate_id' AS candidate_id,
    doc ->> 'candidate_name' AS candidate_name,
    doc ->> 'party_affiliation' AS party_affiliation,
    doc ->> 'place_of_birth' AS place_of_birth,
    doc ->> 'promises' AS promises,
    doc ->> 'photo_url' AS photo_url,
    doc ->> 'biography' AS biography,
    doc ->> 'campaign_platform' AS campaign_platform,
    try_cast((doc ->> 'voting_time') || '+00' AS TIMESTAMPTZ) AS voting_time,
    try_cast(doc ->> 'vote' AS INT) AS vote,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN (doc ->> 'registered_age') IS NOT NULL AND NOT (json_type(doc, 'registered_age') LIKE '%INT'
                AND try_cast(doc ->> 'registered_age' AS INT) IS NOT NULL) THEN 'wrong_type'
        WHEN (doc ->> 'vote') IS NOT NULL AND NOT (json_type(doc, 'vote') LIKE '%INT'
                AND try_cast(doc ->> 'vote' AS INT) IS NOT NULL) THEN 'wrong_type'
        WHEN json_type(doc, 'address') NOT IN ('OBJECT', 'NULL') THEN 'wrong_type'
        WHEN (doc ->> 'voting_time') IS DISTINCT FROM
                strftime(voting_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') THEN 'wrong_type'
    END AS reason
FROM objects
