SELECT
    address_state,
    coalesce(sum(vote) FILTER (party_affiliation = 'Bear'), 0)::BIGINT AS bear_votes,
    coalesce(sum(vote) FILTER (party_affiliation = 'Tiger'), 0)::BIGINT AS tiger_votes,
    coalesce(sum(vote) FILTER (party_affiliation = 'Eagle'), 0)::BIGINT AS eagle_votes,
    coalesce(sum(vote), 0)::BIGINT - bear_votes - tiger_votes - eagle_votes AS other_votes,
    coalesce(sum(vote), 0)::BIGINT AS total_votes
FROM votes JOIN voters USING (voter_id) JOIN candidates USING (candidate_id)
GROUP BY 1
