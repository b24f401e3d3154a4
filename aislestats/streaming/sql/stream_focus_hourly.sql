SELECT epoch_us(date_trunc('hour', make_timestamp(event_timestamp))) AS hour_us, focus_key,
    count(*) FILTER (NOT late AND event_name = 'view_item') AS views,
    sum(if(late, 0, quantity))::BIGINT AS units,
    round(sum(if(late, 0, amount)), 2)::DOUBLE AS revenue,
    count(*) FILTER (late) AS late_entries
FROM (SELECT *, epoch_us(received_at) - event_timestamp > 7200000000 AS late FROM live_entries)
WHERE event_name IN ('view_item', 'purchase') AND focus_key IS NOT NULL
GROUP BY ALL
