SELECT day + age::INT AS day, category,
    count(DISTINCT user_pseudo_id) FILTER (age < 1) AS visitors_1d,
    count(DISTINCT user_pseudo_id) FILTER (age < 7) AS visitors_7d,
    count(DISTINCT user_pseudo_id) AS visitors_28d
FROM (SELECT day, category, user_pseudo_id, unnest(range(28)) AS age FROM item_views)
WHERE user_pseudo_id IS NOT NULL AND day + age::INT <= (SELECT max(day) FROM hits)
GROUP BY 1, 2
