-- The first result of every distinct profile response, with the reason why there is none to use.
WITH responses AS (
    SELECT 'voter' AS kind, * FROM voter_profiles
    UNION
    SELECT 'candidate', * FROM candidate_profiles
),
objects AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM responses)
SELECT
    kind,
    seq,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed_call'
        WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'bad_body'
        WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.results[*].registered.age'))
            THEN 'bad_body'
    END AS fault,
    CASE WHEN fault IS NULL THEN doc -> '$.results[0]' END AS profile
FROM objects
