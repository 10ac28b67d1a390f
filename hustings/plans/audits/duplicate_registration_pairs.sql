-- levenshtein() counts bytes, so the characters of each pair are first mapped to one byte each.
WITH people AS (
    SELECT
        voter_id, date_of_birth, address_postcode,
        regexp_replace(lower(trim(voter_name, ' ')), ' +', ' ', 'g') AS name,
        voter_id IN (SELECT voter_id FROM votes) AS voted
    FROM voters
    WHERE name <> '' AND address_postcode <> ''
),
pairs AS (
    SELECT
        a.voter_id AS voter_id_a,
        b.voter_id AS voter_id_b,
        a.voted AND b.voted AS both_voted,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS characters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a.name, characters, bytes), translate(b.name, characters, bytes)) AS edits
    FROM people AS a JOIN people AS b USING (date_of_birth, address_postcode)
    WHERE a.voter_id < b.voter_id
)
SELECT voter_id_a, voter_id_b, edits::INT AS name_distance, both_voted
FROM pairs
WHERE edits <= 2
