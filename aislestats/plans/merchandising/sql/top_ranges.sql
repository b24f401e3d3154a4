WITH ranked AS (
    SELECT month, focus_key, coalesce(nullif(range_name, ''), '(not set)') AS name,
        round(sum(amount), 2) AS own,
        row_number() OVER (PARTITION BY month, focus_key ORDER BY own DESC, name) AS place,
        sum(own) OVER (PARTITION BY month, focus_key) AS whole
    FROM item_sales
    WHERE focus_key IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING own > 0
)
SELECT month, focus_key, least(place, 6)::INT AS rank, if(place <= 5, name, NULL) AS range_name,
    count(*) AS ranges, sum(own)::DOUBLE AS revenue, sum(own)::DOUBLE / max(whole)::DOUBLE AS share
FROM ranked
GROUP BY ALL
