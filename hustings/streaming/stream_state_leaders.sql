WITH totals AS (
    SELECT address_state AS state, candidate_id, coalesce(sum(vote), 0)::BIGINT AS total_votes
    FROM decoded_votes
    WHERE reason IS NULL
    GROUP BY 1, 2
)
SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY total_votes DESC, candidate_id))::INT AS place,
    candidate_id, candidate_name, party_affiliation, total_votes
FROM totals JOIN candidates USING (candidate_id)
QUALIFY place <= 3
