WITH carts AS (
    SELECT user_pseudo_id, session_id, max(event_timestamp) AS last_cart_us
    FROM live_hits
    WHERE event_name = 'add_to_cart'
    GROUP BY ALL
),
contents AS (
    SELECT user_pseudo_id, session_id, count(DISTINCT item_name) AS names
    FROM live_entries
    WHERE event_name = 'add_to_cart'
    GROUP BY ALL
)
SELECT user_pseudo_id, session_id, last_cart_us, coalesce(max(names), 0) AS items,
    bool_or(event_name = 'begin_checkout') AS reached_checkout
FROM carts
JOIN live_hits USING (user_pseudo_id, session_id)
LEFT JOIN contents USING (user_pseudo_id, session_id)
WHERE event_timestamp - last_cart_us BETWEEN 0 AND 3600000000
    AND last_cart_us + 3600000000 < (SELECT max(event_timestamp) FROM intraday_events)
GROUP BY 1, 2, 3
HAVING NOT bool_or(event_name = 'purchase')
