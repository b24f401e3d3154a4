WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_name) AS own
    FROM (
        SELECT DISTINCT session_key, item_name FROM item_views
        WHERE session_key IS NOT NULL AND item_name IS NOT NULL
    )
)
SELECT a.item_name,
    (row_number() OVER (PARTITION BY a.item_name ORDER BY count(*) DESC, b.item_name))::INT AS rank,
    b.item_name AS other_item, count(*) AS sessions, count(*) / sqrt(a.own * b.own) AS similarity
FROM contents AS a
JOIN contents AS b ON a.session_key = b.session_key AND a.item_name != b.item_name
GROUP BY a.item_name, b.item_name, a.own, b.own
HAVING sessions >= 2
QUALIFY rank <= 5
