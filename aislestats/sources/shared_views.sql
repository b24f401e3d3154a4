WITH
-- The rows of all three event tables, with flat columns. Only the newest delivery of a day counts.
all_hits AS (
    SELECT *,
        '^[\s\p{Z}\x{0b}\x{85}]+|[\s\p{Z}\x{0b}\x{85}]+$' AS padding,
        strptime(event_date, '%Y%m%d')::DATE AS day,
        strftime(day, '%Y-%m') AS month,
        date_trunc('week', day)::DATE AS week,
        [p FOR p IN event_params IF p.key = 'ga_session_id'][1].value.int_value AS session_id,
        user_pseudo_id || '-' || session_id AS session_key,
        coalesce(
            session_traffic_source_last_click.cross_channel_campaign.default_channel_group,
            'Unassigned'
        ) AS channel,
        if(event_name = 'session_start', session_key, NULL) AS started_session,
        if(event_name = 'view_item', session_key, NULL) AS viewing_session,
        if(event_name = 'purchase', ecommerce.transaction_id, NULL) AS transaction_id,
        if(event_name = 'purchase', coalesce(ecommerce.purchase_revenue, 0), 0)::DECIMAL(28, 9)
            AS purchase_amount
    FROM (
        SELECT *, 'daily' AS source FROM web_events
        UNION ALL BY NAME
        SELECT *, 'intraday' AS source FROM intraday_events
        UNION ALL BY NAME
        SELECT *, 'restated' AS source FROM restated_events
        QUALIFY revision = max(revision) OVER (PARTITION BY event_date)
    )
),
-- Their item entries, cleaned and labelled.
all_entries AS (
    SELECT *,
        regexp_replace(item.item_name, padding, '', 'g') AS trimmed_name,
        regexp_replace(item.item_brand, padding, '', 'g') AS trimmed_brand,
        regexp_replace(item.item_category, padding, '', 'g') AS trimmed_category,
        regexp_replace(item.item_category2, padding, '', 'g') AS trimmed_subcategory,
        nullif(trimmed_name, '') AS item_name,
        nullif(trimmed_brand, '') AS brand,
        coalesce(nullif(trimmed_category, ''), '(not set)') AS category,
        coalesce(nullif(trimmed_subcategory, ''), '(not set)') AS subcategory,
        coalesce(brand, string_split(trimmed_name, ' ')[1]) AS range_name,
        if(event_name = 'purchase', coalesce(item.quantity, 1), 0) AS quantity,
        if(event_name = 'purchase', coalesce(item.item_revenue, 0), 0)::DECIMAL(28, 9) AS amount
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS entry_no
        FROM all_hits
    )
),
labelled_entries AS (
    SELECT *, (
        SELECT arg_min(rule.focus_key, rule.rule_order) FROM focus_rules AS rule
        WHERE rule.match_value
            = upper(if(rule.item_field = 'item_category', trimmed_category, trimmed_subcategory))
    ) AS focus_key
    FROM all_entries
),
hits AS (SELECT * FROM all_hits WHERE source = 'daily'),
live_hits AS (SELECT * FROM all_hits WHERE source = 'intraday'),
any_entries AS (SELECT * FROM labelled_entries WHERE source = 'daily'),
live_entries AS (SELECT * FROM labelled_entries WHERE source = 'intraday'),
entries AS (SELECT * FROM any_entries WHERE event_name IN ('view_item', 'purchase')),
item_views AS (SELECT * FROM any_entries WHERE event_name = 'view_item'),
item_sales AS (SELECT * FROM any_entries WHERE event_name = 'purchase'),
-- The valid dashboard requests with their periods.
requests AS (
    SELECT request_id,
        preset_weeks IS NULL AND date_from IS NOT NULL AND date_to IS NOT NULL AS custom,
        if(custom, date_to, requested_on - isodow(requested_on)::INT) AS period_to,
        if(custom, date_from, period_to + 1 - 7 * coalesce(preset_weeks, 1)) AS period_from,
        period_from - (period_to - period_from + 1)::INT AS prior_from
    FROM period_requests
    WHERE period_from <= period_to
),
-- Each export line once, with its JSON object and status.
checked_lines AS (
    SELECT *,
        if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL)::JSON AS doc,
        CASE
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT coalesce(regexp_full_match((doc -> 'event_date')::TEXT, '"[0-9]{8}"'), false)
                OR try_strptime(doc ->> 'event_date', '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN coalesce(doc ->> 'event_name', '') = '' THEN 'no_name'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', doc, NULL) AS event,
        event ->> 'event_name' AS event_name,
        (event ->> '$.ecommerce.purchase_revenue')::DOUBLE AS purchase_revenue,
        json_extract_string(
            [
                p FOR p IN json_extract(event, '$.event_params[*]')
                IF (p ->> 'key') = 'ga_session_id'
            ][1],
            '$.value.int_value'
        )::BIGINT AS session_id
    FROM (SELECT DISTINCT * FROM export_lines)
)
