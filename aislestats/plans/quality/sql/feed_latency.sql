SELECT event_date, count(*) AS events,
    count(*) FILTER (delay_us < 0) AS early,
    count(*) FILTER (delay_us BETWEEN 0 AND 60e6) AS within_a_minute,
    count(*) FILTER (delay_us > 60e6 AND delay_us <= 3600e6) AS within_an_hour,
    count(*) FILTER (delay_us > 3600e6 AND delay_us <= 86400e6) AS within_a_day,
    count(*) FILTER (delay_us > 86400e6) AS later,
    max(delay_us) AS longest_delay_us
FROM (SELECT event_date, epoch_us(received_at) - event_timestamp AS delay_us FROM intraday_events)
GROUP BY event_date
