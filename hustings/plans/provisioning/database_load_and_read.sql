WITH stored_candidates AS (
    SELECT candidate_id, true AS on_roster
    FROM candidates
    WHERE greatest(length(candidate_id), length(candidate_name), length(party_affiliation), length(place_of_birth))
        <= 255
),
stored_voters AS (
    SELECT *
    FROM voters
    WHERE greatest(
        length(voter_id), length(voter_name), length(gender), length(nationality),
        length(registration_number), length(address_street), length(address_city), length(address_state),
        length(address_country), length(address_postcode), length(email), length(phone_number)
    ) <= 255
),
stored_votes AS (SELECT * FROM votes WHERE greatest(length(voter_id), length(candidate_id)) <= 255)
SELECT
    address_state,
    count(*) AS registered,
    count(candidate_id) AS voted,
    coalesce(sum(vote) FILTER (on_roster), 0)::BIGINT AS total_votes,
    max(voting_time) AS last_voting_time
FROM stored_voters LEFT JOIN stored_votes USING (voter_id) LEFT JOIN stored_candidates USING (candidate_id)
GROUP BY 1
