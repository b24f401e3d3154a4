WITH daily AS (
    SELECT day, focus_key,
        count(DISTINCT viewing_session) AS sessions,
        count(DISTINCT transaction_id) AS transactions,
        round(sum(amount), 2)::DOUBLE AS revenue
    FROM entries
    WHERE focus_key IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
    past.sessions AS sessions_ly, past.transactions AS transactions_ly, past.revenue AS revenue_ly
FROM daily AS now
LEFT JOIN daily AS past ON past.focus_key = now.focus_key AND past.day = now.day - 364
WHERE now.day BETWEEN '2025-08-18' AND '2026-09-13'
