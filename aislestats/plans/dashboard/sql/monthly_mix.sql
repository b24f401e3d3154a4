SELECT *, sessions / nullif(sum(sessions) OVER (PARTITION BY month_no), 0) AS share
FROM (
    SELECT month(day)::INT AS month_no, category, count(DISTINCT session_key) AS sessions
    FROM item_views
    WHERE day BETWEEN '2024-09-01' AND '2026-08-31'
    GROUP BY ALL
)
