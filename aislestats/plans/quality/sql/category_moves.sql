WITH weeks AS (
    SELECT item.item_id AS item_id, week, lower(category) AS folded
    FROM entries
    WHERE item.item_id NOT IN ('', '(not set)') AND lower(category) != '(not set)'
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item_id, week ORDER BY count(*) DESC, folded) = 1
),
stays AS (
    SELECT item_id, folded, min(week) AS first_week, max(week) AS last_week
    FROM weeks
    GROUP BY item_id, folded
    HAVING count(*) >= 2
),
items AS (
    SELECT arg_min(folded, first_week) AS category_from, arg_max(folded, last_week) AS category_to,
        max(last_week) AS seen_week
    FROM stays
    GROUP BY item_id
)
SELECT category_from, category_to, count(*) AS items, max(seen_week) AS last_seen_week,
    count(*) / sum(count(*)) OVER (PARTITION BY category_from) AS share
FROM items
GROUP BY category_from, category_to
QUALIFY category_from != category_to AND count(*) >= 3
