WITH first_votes AS (
    SELECT voters.address_state, seq, published_at
    FROM decoded_votes JOIN voters USING (voter_id)
    WHERE reason IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY voter_id)
),
counted AS (SELECT *, row_number() OVER (PARTITION BY address_state ORDER BY seq) AS so_far FROM first_votes),
states AS (SELECT address_state, count(*) AS registered FROM voters GROUP BY 1),
goals AS (SELECT *, unnest([10, 25, 50, 75]) AS milestone FROM states)
SELECT goals.address_state, milestone, registered, so_far AS needed, seq, published_at
FROM goals
JOIN counted ON goals.address_state IS NOT DISTINCT FROM counted.address_state
    AND so_far = ceil(registered * milestone / 100)
