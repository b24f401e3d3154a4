WITH prices AS (
    SELECT item_name, week, item.price AS price, count(*) AS hits,
        count(*) FILTER (event_name = 'view_item') AS views,
        sum(quantity) AS units
    FROM entries
    WHERE item_name != '(not set)' AND item.price IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT item_name, week, first(price ORDER BY hits DESC, price) AS price,
        sum(views)::BIGINT AS views, sum(units)::BIGINT AS units
    FROM prices
    GROUP BY item_name, week
)
SELECT *,
    lag(week) OVER in_order AS week_before,
    lag(price) OVER in_order AS price_before,
    lag(views) OVER in_order AS views_before,
    lag(units) OVER in_order AS units_before
FROM weeks
WINDOW in_order AS (PARTITION BY item_name ORDER BY week)
QUALIFY price != price_before
