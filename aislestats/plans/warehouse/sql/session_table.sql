WITH viewed AS (
    SELECT user_pseudo_id, session_id, count(DISTINCT item_name) AS names
    FROM item_views
    GROUP BY ALL
)
SELECT user_pseudo_id, session_id, min(day) AS day,
    min(event_timestamp) AS started_us, max(event_timestamp) AS ended_us,
    first(channel ORDER BY event_timestamp, channel) AS channel,
    count(*) AS events,
    coalesce(max(names), 0) AS items_viewed,
    count(DISTINCT transaction_id) AS transactions,
    round(sum(purchase_amount), 2)::DOUBLE AS revenue
FROM hits LEFT JOIN viewed USING (user_pseudo_id, session_id)
WHERE session_key IS NOT NULL
GROUP BY ALL
