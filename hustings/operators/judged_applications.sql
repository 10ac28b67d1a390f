-- Every voter profile response as a row of the roll, with the reason why registration refuses it.
WITH flat AS (
    SELECT
        seq,
        fault,
        profile ->> '$.login.uuid' AS voter_id,
        list_aggregate(profile ->> ['$.name.first', '$.name.last'], 'string_agg', ' ') AS voter_name,
        try_cast(regexp_extract(profile ->> '$.dob.date', '^\d{4}-\d\d-\d\d') AS DATE) AS date_of_birth,
        profile ->> '$.gender' AS gender,
        profile ->> '$.nat' AS nationality,
        profile ->> '$.login.username' AS registration_number,
        list_aggregate(profile ->> ['$.location.street.number', '$.location.street.name'], 'string_agg', ' ')
            AS address_street,
        profile ->> '$.location.city' AS address_city,
        profile ->> '$.location.state' AS address_state,
        profile ->> '$.location.country' AS address_country,
        profile ->> '$.location.postcode' AS address_postcode,
        profile ->> '$.email' AS email,
        profile ->> '$.phone' AS phone_number,
        profile ->> '$.picture.large' AS picture,
        try_cast(profile ->> '$.registered.age' AS INT) AS registered_age
    FROM decoded_profiles
    WHERE kind = 'voter'
),
checked AS (
    SELECT *, coalesce(fault, CASE
        WHEN voter_id IS NULL THEN 'missing_id'
        WHEN greatest(
            length(voter_id), length(voter_name), length(gender), length(nationality),
            length(registration_number), length(address_street), length(address_city), length(address_state),
            length(address_country), length(address_postcode), length(email), length(phone_number)
        ) > 255 THEN 'too_long'
        WHEN voter_id IN (SELECT voter_id FROM voters) THEN 'already_registered'
    END) AS broken_rule
    FROM flat
)
SELECT
    * EXCLUDE (fault, broken_rule),
    coalesce(
        broken_rule, CASE WHEN seq > min(seq) OVER (PARTITION BY voter_id, broken_rule) THEN 'duplicate' END
    ) AS reason
FROM checked
