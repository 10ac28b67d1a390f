WITH usable AS (
    SELECT
        *,
        [candidate_name, party_affiliation, photo_url] AS variant,
        sum(coalesce(vote, 0)) OVER (PARTITION BY candidate_id, variant) AS variant_votes
    FROM decoded_votes
    WHERE reason IS NULL AND candidate_id IS NOT NULL
)
SELECT
    candidate_id,
    last(candidate_name ORDER BY seq) AS candidate_name,
    last(photo_url ORDER BY seq) AS photo_url,
    count(DISTINCT variant) AS variants,
    sum(coalesce(vote, 0))::BIGINT AS total_votes,
    max(variant_votes)::BIGINT AS largest_variant_votes,
    total_votes - largest_variant_votes AS hidden_votes
FROM usable
GROUP BY 1
HAVING variants > 1
