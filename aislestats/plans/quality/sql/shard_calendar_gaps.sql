WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM hits
),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY event_name ORDER BY day))::INT AS run,
        day NOT IN (SELECT day FROM hits) AS no_shard
    FROM (
        SELECT day, unnest(['session_start', 'view_item', 'purchase']) AS event_name FROM calendar
    )
    ANTI JOIN hits USING (day, event_name)
)
SELECT event_name, min(day) AS gap_from, max(day) AS gap_to, count(*)::INT AS days,
    (count(*) FILTER (no_shard))::INT AS days_without_shard
FROM missing
GROUP BY event_name, run
