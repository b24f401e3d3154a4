WITH attributes AS (
    SELECT item_name, unnest(['id', 'category', 'subcategory', 'brand', 'focus']) AS attribute,
        unnest([item.item_id, category, subcategory, brand, focus_key]) AS value
    FROM entries
    WHERE item_name IS NOT NULL
)
SELECT item_name, attribute, first(value ORDER BY n DESC, value NULLS LAST) AS value,
    max(n) AS hits, sum(n)::BIGINT AS entries, count(*) AS variants
FROM (SELECT *, count(*) AS n FROM attributes GROUP BY ALL)
GROUP BY ALL
