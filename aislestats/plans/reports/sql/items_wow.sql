WITH fortnight AS (
    SELECT *, day >= '2026-09-07' AS now FROM entries
    WHERE day BETWEEN '2026-08-31' AND '2026-09-13' AND item_name IS NOT NULL
),
attributes AS (
    SELECT item_name, unnest([1, 2, 3, 4, 5]) AS attribute,
        unnest([item.item_id, category, subcategory, brand, focus_key]) AS value
    FROM fortnight
),
winners AS (
    SELECT item_name, attribute, value FROM attributes
    GROUP BY item_name, attribute, value
    QUALIFY 1 = row_number()
        OVER (PARTITION BY item_name, attribute ORDER BY count(*) DESC, value NULLS LAST)
),
usual AS (SELECT item_name, list(value ORDER BY attribute) AS top FROM winners GROUP BY ALL)
SELECT item_name AS n, top[1] AS id, top[2] AS c, top[3] AS c2, top[4] AS b, top[5] AS k,
    count(DISTINCT viewing_session) FILTER (now) AS s,
    count(DISTINCT transaction_id) FILTER (now) AS t,
    sum(if(now, quantity, 0))::BIGINT AS ip,
    round(sum(if(now, amount, 0)), 2)::DOUBLE AS r,
    count(DISTINCT viewing_session) FILTER (NOT now) AS s_p,
    count(DISTINCT transaction_id) FILTER (NOT now) AS t_p,
    sum(if(now, 0, quantity))::BIGINT AS ip_p,
    round(sum(if(now, 0, amount)), 2)::DOUBLE AS r_p
FROM fortnight JOIN usual USING (item_name)
GROUP BY ALL
HAVING s > 0 OR r > 0 OR r_p > 0
ORDER BY s DESC, r DESC, n
LIMIT 1500
