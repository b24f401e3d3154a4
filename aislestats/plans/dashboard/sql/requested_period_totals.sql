WITH matched AS (
    SELECT request_id, rule.focus_key, viewing_session, transaction_id, amount,
        day >= period_from AS now
    FROM requests
    CROSS JOIN focus_rules AS rule
    LEFT JOIN entries ON entries.focus_key = rule.focus_key AND day BETWEEN prior_from AND period_to
)
SELECT request_id, focus_key,
    count(DISTINCT viewing_session) FILTER (now) AS sessions,
    count(DISTINCT transaction_id) FILTER (now) AS transactions,
    round(sum(if(now, amount, 0)), 2)::DOUBLE AS revenue,
    count(DISTINCT viewing_session) FILTER (NOT now) AS sessions_prior,
    count(DISTINCT transaction_id) FILTER (NOT now) AS transactions_prior,
    round(sum(if(NOT now, amount, 0)), 2)::DOUBLE AS revenue_prior
FROM matched
GROUP BY ALL
