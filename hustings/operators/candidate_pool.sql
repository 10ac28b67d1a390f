-- The first usable profile of every would-be candidate, with the party that the public seed draws for them.
SELECT
    seq,
    profile ->> '$.login.uuid' AS candidate_id,
    list_aggregate(profile ->> ['$.name.first', '$.name.last'], 'string_agg', ' ') AS candidate_name,
    ['Bear', 'Tiger', 'Eagle'][1 + ('0x' || left(md5('42:' || candidate_id), 8))::BIGINT % 3]
        AS party_affiliation,
    profile ->> '$.location.timezone.description' AS place_of_birth,
    profile ->> '$.login.sha256' AS promises,
    profile ->> '$.picture.large' AS photo_url
FROM decoded_profiles
WHERE kind = 'candidate'
    AND candidate_id IS NOT NULL
    AND greatest(length(candidate_id), length(candidate_name), length(place_of_birth)) <= 255
QUALIFY seq = min(seq) OVER (PARTITION BY candidate_id)
