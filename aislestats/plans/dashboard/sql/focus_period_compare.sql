SELECT focus_key,
    count(DISTINCT viewing_session) FILTER (now) AS sessions,
    count(DISTINCT transaction_id) FILTER (now) AS transactions,
    sum(if(now, quantity, 0))::BIGINT AS units,
    round(sum(if(now, amount, 0)), 2)::DOUBLE AS revenue,
    count(DISTINCT viewing_session) FILTER (NOT now) AS sessions_prior,
    count(DISTINCT transaction_id) FILTER (NOT now) AS transactions_prior,
    sum(if(NOT now, quantity, 0))::BIGINT AS units_prior,
    round(sum(if(NOT now, amount, 0)), 2)::DOUBLE AS revenue_prior,
    transactions / nullif(sessions, 0) AS conversion,
    (sessions - sessions_prior) / nullif(sessions_prior, 0) AS sessions_change,
    (revenue - revenue_prior) / nullif(revenue_prior, 0) AS revenue_change
FROM focus_rules
LEFT JOIN (
    SELECT *, day >= '2026-09-07' AS now FROM entries WHERE day BETWEEN '2026-08-31' AND '2026-09-13'
) USING (focus_key)
GROUP BY focus_key
