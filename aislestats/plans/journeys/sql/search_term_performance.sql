WITH searches AS (
    SELECT session_key, event_timestamp,
        regexp_replace(
            [p FOR p IN event_params IF p.key = 'search_term'][1].value.string_value,
            padding, '', 'g'
        ) AS sent,
        lower(coalesce(nullif(sent, ''), '(not set)')) AS term
    FROM hits
    WHERE event_name = 'search'
),
followed AS (
    SELECT term,
        count(DISTINCT later.session_key) FILTER (later.event_name = 'view_item') AS viewed,
        count(DISTINCT later.session_key) FILTER (later.event_name = 'purchase') AS purchased
    FROM searches LEFT JOIN hits AS later
        ON later.session_key = searches.session_key
        AND later.event_timestamp >= searches.event_timestamp
    GROUP BY term
)
SELECT term, count(*) AS searches, count(DISTINCT session_key) AS sessions, viewed, purchased,
    purchased / nullif(sessions, 0) AS conversion
FROM searches JOIN followed USING (term)
GROUP BY term, viewed, purchased
