SELECT event_date, event_name,
    sum(least(a, b))::BIGINT AS matched,
    sum(a - least(a, b))::BIGINT AS only_daily,
    sum(b - least(a, b))::BIGINT AS only_intraday,
    count(*) FILTER (b = 0) AS missed_hits
FROM (
    SELECT event_date, event_name, event_timestamp, user_pseudo_id,
        count(*) FILTER (source = 'daily') AS a, count(*) FILTER (source = 'intraday') AS b
    FROM all_hits
    WHERE source != 'restated' AND event_date IN (
        SELECT event_date FROM web_events INTERSECT SELECT event_date FROM intraday_events
    )
    GROUP BY ALL
)
GROUP BY ALL
