SELECT day::TEXT AS d, focus_key AS k, range_name AS rg, subcategory AS c2,
    round(sum(amount), 2)::DOUBLE AS r
FROM item_sales
WHERE day BETWEEN '2026-08-17' AND '2026-09-13' AND focus_key IS NOT NULL
GROUP BY ALL
HAVING r > 0
