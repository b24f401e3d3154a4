SELECT user_pseudo_id,
    (row_number() OVER (ORDER BY count(*) DESC, user_pseudo_id))::INT AS rank,
    count(*) AS events,
    count(*) / (SELECT count(*) FROM web_events) AS share,
    count(DISTINCT session_key) AS sessions,
    count(DISTINCT day) AS active_days,
    max(that_day) AS peak_day_events,
    count(*) FILTER (event_name = 'view_item') AS item_views,
    count(DISTINCT transaction_id) AS transactions
FROM (SELECT *, count(*) OVER (PARTITION BY user_pseudo_id, day) AS that_day FROM hits)
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
QUALIFY rank <= 100
