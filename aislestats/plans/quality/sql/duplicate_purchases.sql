SELECT transaction_id, count(*) AS sends,
    min(event_timestamp) AS first_us, max(event_timestamp) AS last_us,
    count(DISTINCT day) AS days, count(DISTINCT user_pseudo_id) AS visitors,
    round(sum(purchase_amount), 2)::DOUBLE AS reported,
    round(first(purchase_amount ORDER BY event_timestamp, purchase_amount DESC), 2)::DOUBLE AS kept,
    round(reported - kept, 2) AS overstated
FROM hits
WHERE transaction_id NOT IN ('', '(not set)')
GROUP BY transaction_id
HAVING sends > 1
