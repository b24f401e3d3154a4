SELECT event_date,
    coalesce(max(revision), 0) AS revision,
    count(*) AS events,
    (SELECT count(*) FROM web_events WHERE web_events.event_date = merged.event_date)
        AS events_before,
    count(DISTINCT session_key) AS sessions,
    round(sum(purchase_amount), 2)::DOUBLE AS revenue
FROM all_hits AS merged
WHERE source = if(event_date IN (SELECT event_date FROM restated_events), 'restated', 'daily')
GROUP BY event_date
