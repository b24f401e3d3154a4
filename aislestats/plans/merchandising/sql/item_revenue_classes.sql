WITH ranked AS (
    SELECT item_name, round(sum(amount), 2) AS own,
        row_number() OVER (ORDER BY own DESC, item_name) AS rank,
        sum(own) OVER (ORDER BY own DESC, item_name) AS so_far,
        sum(own) OVER () AS whole
    FROM item_sales
    WHERE item_name IS NOT NULL
    GROUP BY item_name
    HAVING own > 0
)
SELECT item_name, own::DOUBLE AS revenue, rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - own) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - own) * 100 < whole * 95 THEN 'B'
        ELSE 'C' END AS revenue_class
FROM ranked
