WITH bought AS (
    SELECT user_pseudo_id, transaction_id, item_name, min(event_timestamp) AS purchased_us
    FROM item_sales
    WHERE user_pseudo_id IS NOT NULL AND item_name IS NOT NULL
        AND transaction_id NOT IN ('', '(not set)')
    GROUP BY ALL
)
SELECT bought.*, count(DISTINCT event_timestamp) AS views,
    purchased_us - min(event_timestamp) AS since_first_us,
    purchased_us - max(event_timestamp) AS since_last_us
FROM bought
LEFT JOIN item_views AS seen
    ON seen.user_pseudo_id = bought.user_pseudo_id AND seen.item_name = bought.item_name
    AND event_timestamp BETWEEN purchased_us - 30 * 86400000000 AND purchased_us
GROUP BY 1, 2, 3, 4
