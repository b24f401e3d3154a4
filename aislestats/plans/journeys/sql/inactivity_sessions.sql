WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp)
        OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS pause_us
    FROM hits
    WHERE user_pseudo_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us IS NULL OR pause_us > 1800000000)
        OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
    FROM paused
)
SELECT user_pseudo_id, visit_no,
    min(event_timestamp) AS started_us, max(event_timestamp) AS ended_us, count(*) AS events,
    count(DISTINCT session_id) AS session_ids, count(*) - count(session_id) AS without_id,
    bool_or(event_name = 'purchase') AS purchased
FROM numbered
GROUP BY ALL
