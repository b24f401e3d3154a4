SELECT day, event_name, event_timestamp, entry_no::INT AS entry_no, session_key, item_name,
    category, subcategory, range_name, focus_key, transaction_id,
    if(event_name = 'purchase', quantity, NULL) AS units,
    if(event_name = 'purchase', coalesce(item.item_revenue, 0), NULL) AS revenue
FROM entries
