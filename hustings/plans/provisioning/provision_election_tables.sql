WITH filled AS (
    SELECT 'candidates' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM candidates) ON * EXCLUDE (table_rows))
    UNION ALL
    SELECT 'voters', *
    FROM (UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM voters) ON * EXCLUDE (table_rows))
    UNION ALL
    SELECT 'votes', *
    FROM (UNPIVOT (SELECT count(*) AS table_rows, count(COLUMNS(*)) FROM votes) ON * EXCLUDE (table_rows))
)
SELECT
    filled.table_name,
    column_name,
    ordinal_position AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
        ELSE 'timestamp' END AS data_type,
    table_rows,
    value AS filled_rows
FROM filled
JOIN information_schema.columns AS declared ON declared.table_name = filled.table_name AND column_name = name
