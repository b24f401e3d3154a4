WITH weekly AS (
    SELECT week, subcategory, round(sum(amount), 2) AS r
    FROM entries
    WHERE day BETWEEN '2023-04-03' AND '2026-09-13'
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sum(r) DESC, min(week), subcategory))::INT AS rank,
    subcategory, min(week) AS first_week, sum(r)::DOUBLE AS revenue,
    sum(r)::DOUBLE / nullif(sum(sum(r)) OVER (), 0)::DOUBLE AS share
FROM weekly
GROUP BY subcategory
QUALIFY rank <= 40
