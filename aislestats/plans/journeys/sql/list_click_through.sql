WITH impressions AS (
    SELECT shown.session_key, shown.item_name, shown.category, shown.entry_no::INT AS position,
        count(viewed.item_name) > 0 AS was_clicked
    FROM any_entries AS shown LEFT JOIN item_views AS viewed
        ON viewed.session_key = shown.session_key
        AND viewed.item_name = shown.item_name
        AND viewed.event_timestamp >= shown.event_timestamp
    WHERE shown.event_name = 'view_item_list'
        AND shown.session_key IS NOT NULL AND shown.item_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT category, position, count(*) AS impressions, count(*) FILTER (was_clicked) AS clicked,
    clicked / count(*) AS click_rate
FROM impressions
GROUP BY category, position
