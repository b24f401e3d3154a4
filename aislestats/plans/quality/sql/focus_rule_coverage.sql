WITH claims AS (
    SELECT rule.focus_key, entries.focus_key = rule.focus_key AS wins, item_name, amount
    FROM focus_rules AS rule
    LEFT JOIN entries ON rule.match_value
        = upper(if(rule.item_field = 'item_category', trimmed_category, trimmed_subcategory))
    UNION ALL
    SELECT '(none)', true, item_name, amount FROM entries WHERE focus_key IS NULL
    UNION ALL
    SELECT '(none)', NULL, NULL, NULL
)
SELECT focus_key, count(wins) AS matched, count(*) FILTER (wins) AS won,
    count(DISTINCT item_name) FILTER (wins) AS items,
    round(sum(if(wins, amount, 0)), 2)::DOUBLE AS revenue,
    round(sum(if(NOT wins, amount, 0)), 2)::DOUBLE AS lost_revenue
FROM claims
GROUP BY ALL
