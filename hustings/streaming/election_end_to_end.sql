WITH roll AS (
    SELECT voter_id FROM voters
    UNION ALL
    SELECT voter_id FROM judged_applications WHERE reason IS NULL
),
counted AS (
    SELECT *
    FROM ballots JOIN roll USING (voter_id) JOIN candidates USING (candidate_id)
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY seq) = 1
)
SELECT
    candidate_id, candidate_name, party_affiliation, photo_url,
    sum(coalesce(vote, 1))::BIGINT AS total_votes,
    row_number() OVER (ORDER BY total_votes DESC, candidate_id) = 1 AS is_leader,
    (SELECT count(*) FROM roll) AS total_voters,
    (SELECT count(*) FROM candidates) AS total_candidates
FROM counted
GROUP BY 1, 2, 3, 4
