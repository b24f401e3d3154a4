WITH weekly AS (
    SELECT week, week >= '2026-08-10' AS now, category,
        count(DISTINCT viewing_session) AS s,
        count(DISTINCT transaction_id) AS t,
        round(sum(amount), 2) AS r
    FROM entries
    WHERE day BETWEEN '2026-07-13' AND '2026-09-06'
    GROUP BY ALL
)
SELECT category,
    sum(if(now, s, 0))::BIGINT AS sessions,
    sum(if(now, t, 0))::BIGINT AS transactions,
    sum(if(now, r, 0))::DOUBLE AS revenue,
    sum(if(now, 0, s))::BIGINT AS sessions_prior,
    sum(if(now, 0, t))::BIGINT AS transactions_prior,
    sum(if(now, 0, r))::DOUBLE AS revenue_prior,
    transactions / nullif(sessions, 0) AS conversion,
    (revenue - revenue_prior) / nullif(revenue_prior, 0) AS revenue_change
FROM weekly
GROUP BY category
