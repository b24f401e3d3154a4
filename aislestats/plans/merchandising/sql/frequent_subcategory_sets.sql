WITH RECURSIVE contents AS (
    SELECT DISTINCT transaction_id, lower(subcategory) AS label FROM item_sales
    WHERE transaction_id NOT IN ('', '(not set)') AND lower(subcategory) != '(not set)'
),
whole AS (SELECT count(DISTINCT transaction_id) AS all_baskets FROM contents),
grown AS (
    SELECT transaction_id, [label] AS members FROM contents
    UNION ALL
    SELECT transaction_id, list_append(members, label)
    FROM grown JOIN contents USING (transaction_id) CROSS JOIN whole
    WHERE label > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, label) >= greatest(3, all_baskets / 500)
)
SELECT array_to_string(members, '|') AS labels, len(members)::INT AS size, count(*) AS baskets,
    count(*) / all_baskets AS support
FROM grown CROSS JOIN whole
WHERE len(members) >= 2
GROUP BY members, all_baskets
