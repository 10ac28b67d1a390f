SELECT
    (SELECT count(*) FROM voters) AS total_voters,
    count(*) AS total_candidates,
    count(DISTINCT candidate_id) AS distinct_candidates,
    greatest(3 - count(DISTINCT candidate_id), 0) AS candidates_needed,
    (SELECT count(*) FROM votes) AS recorded_votes,
    (SELECT count(*) FROM voters ANTI JOIN votes USING (voter_id)) AS outstanding_voters,
    count(*) >= 2 AS ready
FROM candidates
