WITH snapped AS (
    SELECT *,
        period_to - (isodow(period_to) % 7)::INT AS week_to,
        period_from + ((8 - isodow(period_from)) % 7)::INT AS first_monday,
        if(first_monday < week_to, first_monday, week_to - 6) AS week_from
    FROM requests
)
SELECT request_id, period_from IS NOT NULL AS valid, period_from, period_to,
    prior_from, period_from - 1 AS prior_to, week_from, week_to,
    week_from - (week_to - week_from + 1)::INT AS week_prior_from
FROM period_requests LEFT JOIN snapped USING (request_id)
