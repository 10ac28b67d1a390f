WITH timed AS (
    SELECT address_state, candidate_id, voting_time
    FROM votes JOIN voters USING (voter_id) JOIN candidates USING (candidate_id)
    WHERE voting_time IS NOT NULL
),
moments AS (
    SELECT DISTINCT address_state, voting_time AS moment, count(*) OVER (PARTITION BY address_state) AS total_votes
    FROM timed
),
counts AS (
    SELECT moments.address_state, total_votes, moment, candidate_id, count(*) AS n
    FROM moments
    JOIN timed ON timed.address_state IS NOT DISTINCT FROM moments.address_state AND voting_time <= moment
    GROUP BY 1, 2, 3, 4
),
standings AS (
    SELECT
        address_state, total_votes, moment,
        arg_max(candidate_id, n) AS leader,
        sum(n)::BIGINT AS counted,
        max(n) > coalesce(list(n ORDER BY n DESC)[2], 0) + total_votes - counted AS decided
    FROM counts
    GROUP BY 1, 2, 3
)
SELECT
    address_state, total_votes,
    min(moment) FILTER (decided) AS decided_at,
    arg_min(leader, moment) FILTER (decided) AS winner_id,
    arg_min(counted, moment) FILTER (decided) AS counted_votes
FROM standings
GROUP BY 1, 2
