WITH compared AS (
    SELECT category,
        count(DISTINCT viewing_session) FILTER (now) AS s,
        count(DISTINCT transaction_id) FILTER (now) AS t,
        round(sum(if(now, amount, 0)), 2)::DOUBLE AS revenue,
        count(DISTINCT viewing_session) FILTER (NOT now) AS s_prior,
        count(DISTINCT transaction_id) FILTER (NOT now) AS t_prior,
        round(sum(if(now, 0, amount)), 2)::DOUBLE AS revenue_prior
    FROM (SELECT *, day >= '2026-08-17' AS now FROM entries)
    WHERE day BETWEEN '2026-07-20' AND '2026-09-13'
    GROUP BY category
),
steps AS (
    SELECT *,
        if(s_prior > 0 AND t_prior > 0, revenue_prior * (s / s_prior), NULL) AS at_new_traffic,
        if(s_prior > 0 AND t_prior > 0, revenue_prior * (t / t_prior), NULL) AS at_new_orders
    FROM compared
)
SELECT category, revenue_prior,
    at_new_traffic - revenue_prior AS from_traffic,
    at_new_orders - at_new_traffic AS from_conversion,
    revenue - at_new_orders AS from_order_value,
    revenue
FROM steps
