WITH sides AS (
    SELECT source, day, channel,
        count(DISTINCT started_session) AS s,
        count(DISTINCT transaction_id) AS t,
        round(sum(purchase_amount), 2)::DOUBLE AS r
    FROM all_hits
    WHERE event_name IN ('session_start', 'purchase')
        AND event_date IN (SELECT event_date FROM restated_events)
    GROUP BY ALL
)
SELECT day, channel,
    CASE WHEN was.s IS NULL THEN 'added' WHEN now.s IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    was.s AS sessions_old, now.s AS sessions_new,
    was.t AS transactions_old, now.t AS transactions_new,
    was.r AS revenue_old, now.r AS revenue_new
FROM (FROM sides WHERE source = 'daily') AS was
FULL JOIN (FROM sides WHERE source = 'restated') AS now USING (day, channel)
WHERE (was.s, was.t, was.r) IS DISTINCT FROM (now.s, now.t, now.r)
