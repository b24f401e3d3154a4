SELECT category, subcategory,
    count(DISTINCT viewing_session) FILTER (now) AS sessions,
    count(DISTINCT transaction_id) FILTER (now) AS transactions,
    round(sum(if(now, amount, 0)), 2)::DOUBLE AS revenue,
    count(DISTINCT viewing_session) FILTER (NOT now) AS sessions_prior,
    count(DISTINCT transaction_id) FILTER (NOT now) AS transactions_prior,
    round(sum(if(now, 0, amount)), 2)::DOUBLE AS revenue_prior,
    (sessions - sessions_prior) / nullif(sessions_prior, 0) AS sessions_change,
    (revenue - revenue_prior) / nullif(revenue_prior, 0) AS revenue_change
FROM (SELECT *, day >= '2026-06-15' AS now FROM entries)
WHERE day BETWEEN '2026-03-16' AND '2026-09-13'
GROUP BY category, subcategory
