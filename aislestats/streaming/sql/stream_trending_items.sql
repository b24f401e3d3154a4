WITH windowed AS (
    SELECT item_name, session_key,
        epoch_us(date_trunc('hour', make_timestamp(event_timestamp)))
            - 3600000000 * unnest(range(6)) AS window_us
    FROM live_entries
    WHERE event_name = 'view_item' AND item_name IS NOT NULL AND session_key IS NOT NULL
)
SELECT window_us,
    (row_number()
        OVER (PARTITION BY window_us ORDER BY count(DISTINCT session_key) DESC, item_name))::INT
        AS rank,
    item_name, count(DISTINCT session_key) AS sessions
FROM windowed
GROUP BY window_us, item_name
QUALIFY rank <= 10
