SELECT item_name,
    count(DISTINCT session_key) FILTER (now AND event_name = 'view_item') AS sessions,
    count(DISTINCT session_key) FILTER (now AND event_name = 'add_to_cart') AS cart_sessions,
    max(day) FILTER (event_name = 'purchase') AS last_sold
FROM (SELECT *, day >= '2026-06-15' AS now FROM any_entries)
WHERE day <= '2026-09-13' AND item_name IS NOT NULL
GROUP BY item_name
HAVING sessions >= 3 AND NOT bool_or(now AND event_name = 'purchase')
