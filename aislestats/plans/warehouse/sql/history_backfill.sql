SELECT day, category,
    count(DISTINCT viewing_session) AS sessions,
    count(DISTINCT transaction_id) AS transactions,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM entries
WHERE day BETWEEN '2024-01-01' AND '2026-09-13'
GROUP BY ALL
