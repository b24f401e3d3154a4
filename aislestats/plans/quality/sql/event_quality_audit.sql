WITH distinct_rows AS (
    SELECT event_date, count(*) AS different FROM (SELECT DISTINCT * FROM web_events) GROUP BY ALL
),
blanks AS (
    SELECT event_date,
        count(*) FILTER (coalesce(trimmed_category, '') = '') AS unlabelled,
        count(*) FILTER (item_name IS NULL) AS nameless
    FROM entries
    GROUP BY ALL
)
SELECT event_date,
    count(*) AS events,
    count(*) - max(different) AS repeats,
    count(*) FILTER (user_pseudo_id IS NULL) AS no_visitor,
    count(*) FILTER (session_id IS NULL) AS no_session_id,
    count(*) FILTER (len([p FOR p IN event_params IF p.key = 'ga_session_id']) > 1)
        AS double_session_id,
    count(*) FILTER (event_name IN ('view_item', 'purchase') AND coalesce(len(items), 0) = 0)
        AS no_items,
    coalesce(max(unlabelled), 0) AS unlabelled_entries,
    coalesce(max(nameless), 0) AS nameless_entries,
    count(*) FILTER (event_name = 'purchase' AND coalesce(transaction_id, '') IN ('', '(not set)'))
        AS no_transaction
FROM hits JOIN distinct_rows USING (event_date) LEFT JOIN blanks USING (event_date)
GROUP BY event_date
