SELECT strptime(event ->> 'event_date', '%Y%m%d')::DATE::TEXT AS d,
    coalesce(
        (event -> 'session_traffic_source_last_click')
            ->> '$.cross_channel_campaign.default_channel_group',
        'Unassigned'
    ) AS ch,
    count(DISTINCT (event ->> 'user_pseudo_id') || '-' || session_id)
        FILTER (event_name = 'session_start') AS s,
    count(DISTINCT event ->> '$.ecommerce.transaction_id') FILTER (event_name = 'purchase') AS t,
    round(
        sum(if(event_name = 'purchase', coalesce(purchase_revenue, 0), 0)::DECIMAL(28, 9)), 2
    )::DOUBLE AS r
FROM checked_lines
WHERE table_suffix BETWEEN '20260831' AND '20260913' AND event_name IN ('session_start', 'purchase')
GROUP BY ALL
