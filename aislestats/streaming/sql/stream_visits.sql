WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp)
        OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause_us
    FROM live_hits
    WHERE user_pseudo_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000)
        OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
    FROM paused
)
SELECT user_pseudo_id, min(event_timestamp) AS started_us, max(event_timestamp) AS ended_us,
    count(*) AS events, count(*) FILTER (event_name = 'view_item') AS item_views,
    round(sum(purchase_amount), 2)::DOUBLE AS revenue
FROM numbered
GROUP BY user_pseudo_id, visit_no
