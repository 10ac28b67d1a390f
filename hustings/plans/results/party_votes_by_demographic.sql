WITH aged AS (
    SELECT *, 2024 - year(date_of_birth) - (strftime(date_of_birth, '%m-%d') > '03-12')::INT AS years
    FROM votes JOIN voters USING (voter_id) JOIN candidates USING (candidate_id)
),
totals AS (
    SELECT
        gender,
        CASE
            WHEN years IS NULL THEN 'unknown'
            WHEN years >= 65 THEN '65_plus'
            WHEN years >= 45 THEN '45_64'
            WHEN years >= 30 THEN '30_44'
            WHEN years >= 18 THEN '18_29'
            ELSE 'under_18'
        END AS age_band,
        party_affiliation,
        coalesce(sum(vote), 0)::BIGINT AS total_votes
    FROM aged
    GROUP BY 1, 2, 3
)
SELECT *, total_votes / nullif(sum(total_votes) OVER (PARTITION BY gender, age_band), 0) AS share
FROM totals
