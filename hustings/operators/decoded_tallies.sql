-- The tally changelog as typed columns, with the reason why a message is unreadable.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM tally_messages),
objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts)
SELECT
    seq, payload, published_at, doc,
    doc ->> 'candidate_id' AS candidate_id,
    doc ->> 'candidate_name' AS candidate_name,
    doc ->> 'party_affiliation' AS party_affiliation,
    doc ->> 'photo_url' AS photo_url,
    try_cast(doc ->> 'total_votes' AS BIGINT) AS total_votes,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN (doc ->> 'total_votes') IS NOT NULL AND NOT (json_type(doc, 'total_votes') LIKE '%INT'
                AND try_cast(doc ->> 'total_votes' AS BIGINT) IS NOT NULL) THEN 'wrong_type'
    END AS reason
FROM objects
