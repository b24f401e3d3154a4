SELECT user_pseudo_id, session_id, item_name, seen.event_timestamp AS viewed_us,
    min(bought.event_timestamp) AS purchased_us
FROM live_entries AS seen JOIN live_entries AS bought USING (user_pseudo_id, session_id, item_name)
WHERE seen.event_name = 'view_item' AND bought.event_name = 'purchase'
    AND bought.event_timestamp - seen.event_timestamp BETWEEN 0 AND 3600000000
GROUP BY ALL
