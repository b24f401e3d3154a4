WITH landings AS (
    SELECT category,
        coalesce(nullif(regexp_replace(device.category, padding, '', 'g'), ''), '(not set)')
            AS device_name,
        CASE [p FOR p IN event_params IF p.key = 'ga_session_number'][1].value.int_value > 1
            WHEN true THEN 'returning' WHEN false THEN 'new' ELSE 'unknown'
        END AS visitor_kind,
        event_timestamp = max(event_timestamp) OVER (PARTITION BY session_key) AS is_last,
        session_key IN (
            SELECT session_key FROM hits WHERE event_name = 'purchase' AND session_key IS NOT NULL
        ) AS bought
    FROM item_views
    WHERE session_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_key ORDER BY event_timestamp, category, device_name, visitor_kind
    )
)
SELECT category, device_name AS device, visitor_kind, count(*) AS sessions,
    count(*) FILTER (is_last AND NOT bought) AS bounced,
    count(*) FILTER (bought) AS purchased,
    purchased / sessions AS conversion
FROM landings
GROUP BY category, device_name, visitor_kind
