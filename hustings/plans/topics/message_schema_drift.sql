WITH expected AS (
    SELECT true AS listed, unnest([
        'voter_id', 'voter_name', 'date_of_birth', 'gender', 'nationality', 'registration_number',
        'address_street', 'address_city', 'address_state', 'address_country', 'address_postcode', 'email',
        'phone_number', 'picture', 'registered_age', 'candidate_id', 'candidate_name', 'party_affiliation',
        'place_of_birth', 'promises', 'photo_url', 'biography', 'campaign_platform', 'voting_time', 'vote',
        'address'
    ]) AS json_key
),
sent AS (SELECT seq, entry.key AS json_key, entry.type FROM decoded_votes, LATERAL json_each(doc) AS entry)
SELECT
    json_key,
    count(listed) > 0 AS declared,
    count(seq) AS messages,
    count(*) FILTER (type = 'NULL') AS null_values,
    (SELECT count(doc) FROM decoded_votes) - count(seq) AS absent,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM sent FULL JOIN expected USING (json_key)
GROUP BY 1
