SELECT month, category,
    round(sum(greatest(amount, 0)), 2)::DOUBLE AS sales,
    round(sum(greatest(-amount, 0)), 2)::DOUBLE AS refunds,
    round(sum(amount), 2)::DOUBLE AS net_revenue,
    sum(if(amount > 0 AND quantity > 0 AND shortfall > 0, shortfall, 0))::DOUBLE AS discounts,
    sum(greatest(quantity, 0))::BIGINT AS units_sold,
    sum(greatest(-quantity, 0))::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM (
    SELECT *, round(item.price::DECIMAL(28, 9), 2) * quantity - round(amount, 2) AS shortfall
    FROM item_sales
)
GROUP BY month, category
