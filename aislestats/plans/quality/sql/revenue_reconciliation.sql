WITH purchases AS (
    SELECT day, purchase_amount, coalesce(len(items), 0) = 0 AS empty,
        coalesce(list_sum([i.item_revenue::DECIMAL(28, 9) FOR i IN items]), 0) AS of_items
    FROM hits
    WHERE event_name = 'purchase'
)
SELECT day, count(*) AS purchases,
    round(sum(purchase_amount), 2)::DOUBLE AS event_revenue,
    round(sum(of_items), 2)::DOUBLE AS item_revenue,
    round(event_revenue - item_revenue, 2) AS difference,
    count(*) FILTER (empty) AS itemless,
    round(sum(if(empty, purchase_amount, 0)), 2)::DOUBLE AS itemless_revenue,
    count(*) FILTER (NOT empty AND round(purchase_amount, 2) > round(of_items, 2)) AS above,
    count(*) FILTER (NOT empty AND round(purchase_amount, 2) < round(of_items, 2)) AS below
FROM purchases
GROUP BY day
