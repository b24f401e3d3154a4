WITH states AS (
    SELECT item.item_id AS item_id, week,
        [coalesce(item_name, '(not set)'), category, subcategory] AS state
    FROM entries
    WHERE item.item_id NOT IN ('', '(not set)')
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item_id, week ORDER BY count(*) DESC, state) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY item_id ORDER BY week)
)
SELECT item_id, (row_number() OVER in_order)::INT AS version,
    state[1] AS item_name, state[2] AS category, state[3] AS subcategory,
    week AS valid_from, lead(week) OVER in_order - 1 AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY item_id ORDER BY week)
