SELECT file_name, line_no, status,
    event ->> 'event_date' AS event_date,
    event_name,
    (event ->> 'event_timestamp')::BIGINT AS event_timestamp,
    event ->> 'user_pseudo_id' AS user_pseudo_id,
    session_id,
    if(status = 'ok', coalesce(json_array_length(event, '$.items'), 0), NULL)::INT AS entries,
    event ->> '$.items[0].item_name' AS first_item_name,
    purchase_revenue
FROM checked_lines
