-- Definitions that the DuckDB statements in the packages' sql folders build on.
-- Those statements round a quotient as round(hundredths / n) / 100: with whole numbers on both
-- sides of the division, an exact half stays exact in floating point.
WITH deliveries AS (
    SELECT *,
        lower(strip_accents(hub_id)) AS hub_match,
        lower(strip_accents(courier_id)) AS courier_match,
        promised_drop_utc::DATE AS full_date,
        date_sub('minute', promised_drop_utc, actual_drop_utc) AS delay_minutes,
        coalesce(actual_drop_utc <= promised_drop_utc, false)::INT AS is_on_time,
        (coalesce(base_cost, 0) + coalesce(fuel_surcharge, 0) + coalesce(other_cost, 0))
            ::DECIMAL(15, 2) AS total_cost,
        coalesce(base_cost, fuel_surcharge, other_cost) IS NOT NULL AS has_cost
    FROM raw_deliveries
    WHERE is_valid = 1
),

valid_orders AS (
    SELECT * FROM raw_orders WHERE is_valid = 1
),

placed_orders AS (
    SELECT DISTINCT ON (order_id) *
    FROM valid_orders
    WHERE event_type = 'create'
    ORDER BY event_ts_utc, raw_order_id
),

final_bills AS (
    SELECT DISTINCT ON (delivery_id) *
    FROM deliveries
    WHERE has_cost
    ORDER BY event_ts_utc DESC, raw_delivery_id DESC
),

hub_members AS (
    SELECT hub_match, coalesce(min(known.hub_id), min(seen.hub_id)) AS member_hub_id
    FROM deliveries AS seen
    LEFT JOIN dim_hub AS known ON lower(strip_accents(known.hub_id)) = hub_match
    WHERE hub_match IS NOT NULL
    GROUP BY hub_match
),

courier_members AS (
    SELECT courier_match, coalesce(min(known.courier_id), min(seen.courier_id)) AS member_courier_id
    FROM deliveries AS seen
    LEFT JOIN dim_courier AS known ON lower(strip_accents(known.courier_id)) = courier_match
    WHERE courier_match IS NOT NULL
    GROUP BY courier_match
),

respelt_deliveries AS (
    SELECT * REPLACE (min(hub_id) OVER (PARTITION BY hub_match) AS hub_id) FROM deliveries
),

calendar AS (
    SELECT
        strftime(d, '%Y%m%d')::INT AS date_key,
        d::DATE AS full_date,
        isoyear(d)::INT AS iso_year,
        week(d)::INT AS iso_week,
        year(d)::INT AS year_num,
        quarter(d)::INT AS quarter_num,
        month(d)::INT AS month_num,
        strftime(d, '%b') AS month_name,
        day(d)::INT AS day_of_month,
        isodow(d)::INT AS day_of_week,
        strftime(d, '%a') AS day_name,
        (isodow(d) >= 6)::INT AS is_weekend
    FROM (
        SELECT unnest(generate_series(
            min(full_date),
            greatest(min(full_date), max(coalesce(actual_drop_utc, promised_drop_utc))::DATE),
            INTERVAL 1 DAY
        )) AS d
        FROM deliveries
    )
),

broken_values AS (
    SELECT DISTINCT feed, message_no, column_name, violation
    FROM (
        SELECT feed, message_no, column_name,
            CASE
                WHEN sent IS NULL THEN if(column_name IN (
                    'src_system', 'event_type', 'event_ts_utc', 'order_id', 'delivery_id',
                    'payload_json'
                ), 'missing', NULL)
                WHEN column_name = 'src_system' OR suffix(column_name, '_id')
                    THEN if(length(sent) > 64, 'too_long', NULL)
                WHEN column_name IN ('event_type', 'status', 'payment_method')
                    THEN if(length(sent) > 32, 'too_long', NULL)
                WHEN column_name = 'currency' THEN if(length(sent) > 3, 'too_long', NULL)
                WHEN column_name IN ('order_value', 'base_cost', 'fuel_surcharge', 'other_cost')
                    THEN if(abs(sent::DECIMAL(18, 4)) >= 9999999999.995, 'out_of_range', NULL)
                WHEN column_name = 'distance_km'
                    THEN if(abs(sent::DECIMAL(18, 4)) >= 99999.9995, 'out_of_range', NULL)
                WHEN column_name = 'promised_eta_min'
                    THEN if(try_cast(sent AS INT) IS NULL, 'out_of_range', NULL)
                WHEN column_name = 'payload_json' THEN if(json_valid(sent), NULL, 'bad_json')
            END AS violation
        FROM (
            SELECT 'orders' AS feed, message_no::BIGINT AS message_no, column_name, sent
            FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed)
            UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE message_no)))
            UNION ALL
            SELECT 'deliveries', message_no::BIGINT, column_name, sent
            FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_feed)
            UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE message_no)))
        )
    )
    WHERE violation IS NOT NULL
),

landed_orders AS (
    SELECT DISTINCT
        message_no,
        dense_rank() OVER (ORDER BY message_no)
            + (SELECT coalesce(max(raw_order_id), 0) FROM raw_orders) AS raw_order_id,
        src_system,
        event_type,
        date_trunc('millisecond', event_ts_utc + INTERVAL 500 MICROSECOND) AS event_ts_utc,
        date_trunc('millisecond', received_utc + INTERVAL 500 MICROSECOND) + INTERVAL 330 MINUTE
            AS ingest_ts_ist,
        order_id,
        customer_id,
        store_id,
        round(order_value, 2)::DECIMAL(12, 2) AS order_value,
        payment_method,
        promised_eta_min::INT AS promised_eta_min,
        payload_json,
        1 AS is_valid,
        NULL::VARCHAR AS validation_notes
    FROM order_feed
    WHERE message_no NOT IN (SELECT message_no FROM broken_values WHERE feed = 'orders')
),

fitting_deliveries AS (
    SELECT
        message_no,
        src_system,
        event_type,
        date_trunc('millisecond', event_ts_utc + INTERVAL 500 MICROSECOND) AS event_ts_utc,
        date_trunc('millisecond', received_utc + INTERVAL 500 MICROSECOND) + INTERVAL 330 MINUTE
            AS ingest_ts_ist,
        order_id,
        delivery_id,
        courier_id,
        hub_id,
        status,
        date_trunc('millisecond', promised_drop_utc + INTERVAL 500 MICROSECOND)
            AS promised_drop_utc,
        date_trunc('millisecond', actual_drop_utc + INTERVAL 500 MICROSECOND) AS actual_drop_utc,
        round(distance_km, 3)::DECIMAL(8, 3) AS distance_km,
        round(base_cost, 2)::DECIMAL(12, 2) AS base_cost,
        round(fuel_surcharge, 2)::DECIMAL(12, 2) AS fuel_surcharge,
        round(other_cost, 2)::DECIMAL(12, 2) AS other_cost,
        currency,
        payload_json,
        1 AS is_valid,
        NULL::VARCHAR AS validation_notes
    FROM delivery_feed
    WHERE message_no NOT IN (SELECT message_no FROM broken_values WHERE feed = 'deliveries')
),

first_deliveries AS (
    SELECT DISTINCT ON (
        lower(strip_accents(delivery_id)), event_ts_utc, lower(strip_accents(event_type))
    ) *
    FROM fitting_deliveries AS sent
    ANTI JOIN raw_deliveries AS held
        ON held.event_ts_utc = sent.event_ts_utc
        AND lower(strip_accents(held.delivery_id)) = lower(strip_accents(sent.delivery_id))
        AND lower(strip_accents(held.event_type)) = lower(strip_accents(sent.event_type))
    ORDER BY message_no
),

landed_deliveries AS (
    SELECT
        message_no,
        row_number() OVER (ORDER BY message_no)
            + (SELECT coalesce(max(raw_delivery_id), 0) FROM raw_deliveries) AS raw_delivery_id,
        * EXCLUDE message_no
    FROM first_deliveries
),

loaded_deliveries AS (
    SELECT *,
        lower(strip_accents(hub_id)) AS hub_match,
        lower(strip_accents(courier_id)) AS courier_match,
        promised_drop_utc::DATE AS full_date,
        coalesce(actual_drop_utc, promised_drop_utc)::DATE AS drop_date,
        date_sub('minute', promised_drop_utc, actual_drop_utc) AS delay_minutes,
        coalesce(actual_drop_utc <= promised_drop_utc, false)::INT AS is_on_time,
        coalesce(base_cost, 0) + coalesce(fuel_surcharge, 0) + coalesce(other_cost, 0) AS total_cost
    FROM (SELECT * FROM raw_deliveries UNION ALL BY NAME SELECT * FROM landed_deliveries)
    WHERE is_valid = 1
)
