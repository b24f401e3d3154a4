SELECT table_suffix, status, count(*) AS lines, count(DISTINCT file_name) AS files,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    round(
        sum(if(event_name = 'purchase', coalesce(purchase_revenue, 0), 0)::DECIMAL(28, 9)), 2
    )::DOUBLE AS revenue
FROM checked_lines
GROUP BY ALL
