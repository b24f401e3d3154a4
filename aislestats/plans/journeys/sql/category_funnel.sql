WITH steps AS (
    SELECT session_key, category, event_name, event_timestamp AS at_us, month FROM any_entries
    WHERE session_key IS NOT NULL
),
journeys AS (
    SELECT category,
        min(month) FILTER (event_name = 'view_item') AS month,
        min(at_us) FILTER (event_name = 'view_item') AS view_us,
        list(at_us) FILTER (event_name = 'add_to_cart') AS carts,
        list(at_us) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(at_us) FILTER (event_name = 'purchase') AS purchases
    FROM steps
    GROUP BY session_key, category
),
second AS (SELECT *, list_min([t FOR t IN carts IF t >= view_us]) AS cart_us FROM journeys),
third AS (SELECT *, list_min([t FOR t IN checkouts IF t >= cart_us]) AS checkout_us FROM second)
SELECT month, category, count(*) AS viewed, count(cart_us) AS carted,
    count(checkout_us) AS checked_out,
    count(list_min([t FOR t IN purchases IF t >= checkout_us])) AS purchased
FROM third
WHERE view_us IS NOT NULL
GROUP BY ALL
