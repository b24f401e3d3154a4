SELECT week::TEXT AS w, category AS c,
    count(DISTINCT viewing_session) AS s,
    count(DISTINCT item.item_name) FILTER (event_name = 'view_item') AS iv,
    count(DISTINCT transaction_id) AS t,
    sum(quantity)::BIGINT AS ip,
    round(sum(amount), 2)::DOUBLE AS r,
    week IN (SELECT week FROM all_hits WHERE source = 'restated') AS recomputed
FROM all_entries
WHERE event_name IN ('view_item', 'purchase')
    AND source = if(event_date IN (SELECT event_date FROM restated_events), 'restated', 'daily')
GROUP BY week, category
