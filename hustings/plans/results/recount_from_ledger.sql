WITH totals AS (
    SELECT
        candidate_id, candidate_name, party_affiliation,
        count(voter_id) AS ledger_rows,
        coalesce(sum(vote), 0)::BIGINT AS total_votes
    FROM candidates LEFT JOIN votes USING (candidate_id)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    total_votes / nullif(sum(total_votes) OVER (), 0) AS share,
    (row_number() OVER (ORDER BY total_votes DESC, candidate_id))::INT AS place,
    max(total_votes) OVER () - total_votes AS behind_leader
FROM totals
