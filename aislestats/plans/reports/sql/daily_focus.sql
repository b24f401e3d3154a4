SELECT day::TEXT AS d, focus_key AS k,
    count(DISTINCT viewing_session) AS s,
    count(DISTINCT transaction_id) AS t,
    sum(quantity)::BIGINT AS ip,
    round(sum(amount), 2)::DOUBLE AS r
FROM entries
WHERE day BETWEEN '2023-04-03' AND '2026-09-13' AND focus_key IS NOT NULL
GROUP BY ALL
