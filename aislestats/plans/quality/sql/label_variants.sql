WITH spellings AS (
    SELECT field, spelling, count(*) AS entries, count(*) FILTER (sent != spelling) AS padded
    FROM (
        SELECT unnest(['item_category', 'item_category2', 'item_brand']) AS field,
            unnest([item.item_category, item.item_category2, item.item_brand]) AS sent,
            unnest([trimmed_category, trimmed_subcategory, trimmed_brand]) AS spelling
        FROM entries
    )
    WHERE spelling != ''
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (family ORDER BY entries DESC, spelling) AS usual,
    entries / sum(entries) OVER family AS share
FROM spellings
WINDOW family AS (PARTITION BY field, lower(spelling))
QUALIFY count(*) OVER family > 1
