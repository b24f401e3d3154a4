WITH moved AS (
    SELECT category, item_name,
        count(DISTINCT session_key) FILTER (day >= '2026-08-17') AS sessions,
        count(DISTINCT session_key) FILTER (day < '2026-08-17') AS sessions_prior,
        sessions - sessions_prior AS change
    FROM item_views
    WHERE day BETWEEN '2026-07-20' AND '2026-09-13' AND item_name IS NOT NULL
    GROUP BY category, item_name
)
SELECT category, if(change > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY category, direction ORDER BY abs(change) DESC, item_name))::INT
        AS rank,
    item_name, sessions, sessions_prior, change
FROM moved
WHERE change != 0
QUALIFY rank <= 10
