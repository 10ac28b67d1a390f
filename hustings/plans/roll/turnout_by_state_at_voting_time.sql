WITH placed AS (
    SELECT
        message.seq IS NOT NULL AS has_message,
        CASE WHEN has_message THEN message.address_state ELSE voters.address_state END AS state,
        voters.address_state AS roll_state
    FROM votes
    LEFT JOIN voters ON voters.voter_id = votes.voter_id
    LEFT JOIN (SELECT * FROM decoded_voters WHERE reason IS NULL) AS message
        ON message.voter_id = votes.voter_id AND message.published_at <= votes.voting_time
    QUALIFY row_number() OVER (PARTITION BY votes.voter_id ORDER BY published_at DESC, seq DESC) = 1
)
SELECT
    state,
    count(*) AS total_votes,
    count(*) FILTER (has_message) AS from_topic,
    count(*) FILTER (state IS DISTINCT FROM roll_state) AS moved
FROM placed
GROUP BY 1
