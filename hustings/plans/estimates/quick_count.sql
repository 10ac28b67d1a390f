WITH sampled AS (SELECT * FROM votes WHERE ('0x' || left(md5('7:' || voter_id), 8))::BIGINT % 10 = 0)
SELECT
    candidate_id,
    (sum(count(voter_id)) OVER ())::BIGINT AS sample_size,
    count(voter_id) AS sample_votes,
    sample_votes / nullif(sample_size, 0) AS estimated_share,
    1.96 * sqrt(estimated_share * (1 - estimated_share) / sample_size) AS margin
FROM candidates LEFT JOIN sampled USING (candidate_id)
GROUP BY 1
