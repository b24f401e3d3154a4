SELECT month, channel,
    round(sum(if(focus_key = 'garden', amount, 0)), 2)::DOUBLE AS garden,
    round(sum(if(focus_key = 'sofas', amount, 0)), 2)::DOUBLE AS sofas,
    round(sum(if(focus_key = 'dining_tables', amount, 0)), 2)::DOUBLE AS dining_tables,
    round(sum(if(focus_key = 'dining_chairs', amount, 0)), 2)::DOUBLE AS dining_chairs,
    round(sum(if(focus_key = 'mattresses', amount, 0)), 2)::DOUBLE AS mattresses,
    round(sum(if(
        focus_key IN ('garden', 'sofas', 'dining_tables', 'dining_chairs', 'mattresses'), 0, amount
    )), 2)::DOUBLE AS rest,
    round(sum(amount), 2)::DOUBLE AS total
FROM item_sales
GROUP BY ALL
