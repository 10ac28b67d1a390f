WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM voters) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY 1, 2
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_values,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE voters)) LEFT JOIN counts USING (column_name)
GROUP BY 1
