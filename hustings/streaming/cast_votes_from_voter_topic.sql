WITH casting AS (
    SELECT *, ('0x' || left(md5('42:' || voter_id), 8))::BIGINT % (SELECT count(*) FROM candidates) AS choice
    FROM decoded_voters ANTI JOIN votes USING (voter_id)
    WHERE reason IS NULL AND length(voter_id) <= 255
    QUALIFY seq = min(seq) OVER (PARTITION BY voter_id)
),
numbered AS (SELECT *, row_number() OVER (ORDER BY candidate_id) - 1 AS choice FROM candidates)
SELECT
    voter_id, seq, voter_name, address_state, candidate_id, candidate_name, party_affiliation,
    date_trunc('second', published_at) AS voting_time,
    1 AS vote
FROM casting JOIN numbered USING (choice)
