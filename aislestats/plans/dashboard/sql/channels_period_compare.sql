SELECT channel,
    count(DISTINCT started_session) FILTER (now) AS sessions,
    count(DISTINCT transaction_id) FILTER (now) AS transactions,
    round(sum(if(now, purchase_amount, 0)), 2)::DOUBLE AS revenue,
    count(DISTINCT started_session) FILTER (NOT now) AS sessions_prior,
    count(DISTINCT transaction_id) FILTER (NOT now) AS transactions_prior,
    round(sum(if(now, 0, purchase_amount)), 2)::DOUBLE AS revenue_prior,
    transactions / nullif(sessions, 0) AS conversion,
    revenue / nullif(transactions, 0) AS order_value,
    sessions / nullif(sum(sessions) OVER (), 0) AS session_share
FROM (SELECT *, day >= '2026-08-17' AS now FROM hits)
WHERE day BETWEEN '2026-07-20' AND '2026-09-13' AND event_name IN ('session_start', 'purchase')
GROUP BY channel
