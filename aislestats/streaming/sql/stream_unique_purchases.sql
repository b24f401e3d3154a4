SELECT transaction_id, event_date, event_timestamp, user_pseudo_id,
    coalesce(ecommerce.purchase_revenue, 0) AS revenue, count(*) OVER one_order AS sends
FROM live_hits
WHERE transaction_id NOT IN ('', '(not set)')
WINDOW one_order AS (PARTITION BY transaction_id)
QUALIFY 1 = row_number()
    OVER (one_order ORDER BY event_timestamp, revenue DESC, event_date, user_pseudo_id NULLS LAST)
