WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS own
    FROM (
        SELECT DISTINCT transaction_id, item_name FROM item_sales
        WHERE transaction_id NOT IN ('', '(not set)') AND item_name IS NOT NULL
    )
)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS baskets,
    a.own AS baskets_a, b.own AS baskets_b,
    baskets / a.own AS confidence,
    baskets * (SELECT count(DISTINCT transaction_id) FROM contents) / (a.own * b.own) AS lift
FROM contents AS a
JOIN contents AS b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.own, b.own
HAVING baskets >= 2
