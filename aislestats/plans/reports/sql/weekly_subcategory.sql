WITH weekly AS (
    SELECT week, subcategory,
        count(DISTINCT viewing_session) AS s,
        count(DISTINCT item.item_name) FILTER (event_name = 'view_item') AS iv,
        count(DISTINCT transaction_id) AS t,
        sum(quantity) AS ip,
        round(sum(amount), 2) AS r
    FROM entries
    WHERE day BETWEEN '2023-04-03' AND '2026-09-13'
    GROUP BY ALL
),
kept AS (
    SELECT subcategory FROM weekly
    GROUP BY subcategory
    ORDER BY sum(r) DESC, min(week), subcategory
    LIMIT 40
)
SELECT week::TEXT AS w, coalesce(kept.subcategory, 'Other') AS c,
    sum(s)::BIGINT AS s, sum(iv)::BIGINT AS iv, sum(t)::BIGINT AS t, sum(ip)::BIGINT AS ip,
    sum(r)::DOUBLE AS r
FROM weekly LEFT JOIN kept ON kept.subcategory = weekly.subcategory
GROUP BY ALL
