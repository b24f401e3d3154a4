WITH objects AS (
    SELECT file_name, line_no, table_suffix, 'event' AS place, doc AS object FROM checked_lines
    UNION ALL
    SELECT file_name, line_no, table_suffix, 'ecommerce', doc -> 'ecommerce' FROM checked_lines
    UNION ALL
    SELECT file_name, line_no, table_suffix, 'items', unnest(json_extract(doc, '$.items[*]'))
    FROM checked_lines
),
known AS (
    SELECT 'event.' || column_name AS name FROM (DESCRIBE web_events)
    UNION ALL
    SELECT 'ecommerce.' || column_name FROM (DESCRIBE SELECT ecommerce.* FROM web_events)
    UNION ALL
    SELECT 'items.' || column_name FROM (DESCRIBE SELECT unnest(items[1]) FROM web_events)
)
SELECT place, field,
    count(DISTINCT (file_name, line_no)) AS lines,
    count(DISTINCT (file_name, line_no))
        FILTER (json_type(object, '/' || field) = 'NULL') AS null_lines,
    min(table_suffix) AS first_suffix,
    max(table_suffix) AS last_suffix,
    place || '.' || field IN (SELECT name FROM known) AS declared
FROM (SELECT *, unnest(json_keys(object)) AS field FROM objects)
GROUP BY place, field
