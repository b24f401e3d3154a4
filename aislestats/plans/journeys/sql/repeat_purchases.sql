WITH orders AS (
    SELECT min(month) AS month, min(event_timestamp) AS at_us, max(purchase_amount) AS value,
        at_us - lag(min(event_timestamp)) OVER (
            PARTITION BY user_pseudo_id ORDER BY min(event_timestamp), transaction_id
        ) AS gap_us
    FROM hits
    WHERE user_pseudo_id IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
    GROUP BY user_pseudo_id, transaction_id
)
SELECT month, count(*) AS orders, count(gap_us) AS repeat_orders,
    round(sum(value), 2)::DOUBLE AS revenue,
    round(sum(if(gap_us IS NULL, 0, value)), 2)::DOUBLE AS repeat_revenue,
    avg(gap_us / 86400e6) AS mean_gap_days
FROM orders
GROUP BY month
