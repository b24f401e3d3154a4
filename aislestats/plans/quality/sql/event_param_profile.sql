WITH params AS (
    SELECT event_no, event_name, of_name, unnest(event_params, recursive := true)
    FROM (
        SELECT *, row_number() OVER () AS event_no,
            count(*) OVER (PARTITION BY event_name) AS of_name
        FROM web_events
    )
)
SELECT event_name, key AS param_key,
    count(DISTINCT event_no) AS events,
    count(DISTINCT event_no) FILTER (uses > 1) AS doubled,
    count(int_value) AS as_int, count(string_value) AS as_string, count(double_value) AS as_double,
    count(DISTINCT int_value) AS distinct_ints, count(DISTINCT string_value) AS distinct_strings,
    count(DISTINCT event_no) / max(of_name) AS coverage
FROM (SELECT *, count(*) OVER (PARTITION BY event_no, key) AS uses FROM params)
GROUP BY ALL
