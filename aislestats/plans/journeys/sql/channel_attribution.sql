WITH placed AS (
    SELECT user_pseudo_id, transaction_id, min(event_timestamp) AS at_us,
        max(purchase_amount)::DOUBLE AS value
    FROM hits
    WHERE user_pseudo_id IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
    GROUP BY ALL
),
touches AS (
    SELECT DISTINCT user_pseudo_id AS visitor, event_timestamp, channel FROM hits
    WHERE event_name = 'session_start'
),
credits AS (
    SELECT [user_pseudo_id, transaction_id] AS order_key, value,
        coalesce(channel, 'Unassigned') AS channel, count(*) OVER one_order AS parts,
        row_number() OVER (one_order ORDER BY event_timestamp, channel) AS place
    FROM placed
    LEFT JOIN touches ON visitor = user_pseudo_id
        AND event_timestamp BETWEEN at_us - 30 * 86400000000 AND at_us
    WINDOW one_order AS (PARTITION BY user_pseudo_id, transaction_id)
)
SELECT channel, count(DISTINCT order_key) AS orders,
    sum(if(place = 1, value, 0)) AS first_touch,
    sum(if(place = parts, value, 0)) AS last_touch,
    sum(value / parts) AS linear
FROM credits
GROUP BY ALL
