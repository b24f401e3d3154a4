WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, category) AS size
    FROM (
        SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, month AS cohort, day AS since, category
        FROM item_views
        WHERE user_pseudo_id IS NOT NULL
        ORDER BY day, event_timestamp, category
    )
)
SELECT cohort, category, date_diff('month', since, day)::INT AS months_later,
    count(DISTINCT user_pseudo_id) AS active,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
    active / max(size) AS retention
FROM members JOIN hits USING (user_pseudo_id)
WHERE month >= cohort
GROUP BY 1, 2, 3
