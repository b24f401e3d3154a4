SELECT day, category, source,
    count(DISTINCT viewing_session) AS sessions,
    count(DISTINCT transaction_id) AS transactions,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM all_entries
WHERE day BETWEEN '2026-09-07' AND '2026-09-16'
    AND event_name IN ('view_item', 'purchase')
    AND source = if(event_date IN (SELECT event_date FROM web_events), 'daily', 'intraday')
GROUP BY ALL
