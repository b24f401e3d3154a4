SELECT week, category,
    count(DISTINCT viewing_session) AS sessions,
    count(DISTINCT item.item_name) FILTER (event_name = 'view_item') AS items_viewed,
    count(DISTINCT transaction_id) AS transactions,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM entries
WHERE day BETWEEN '2025-06-16' AND '2026-09-13'
GROUP BY week, category
