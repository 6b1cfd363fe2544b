WITH checked AS (
    SELECT *, concat_ws(
        ',',
        if(distance_km < 0 OR base_cost < 0 OR fuel_surcharge < 0 OR other_cost < 0,
            'negative_amount', NULL),
        if(status = 'delivered' AND actual_drop_utc IS NULL, 'no_drop_time', NULL),
        if(coalesce(base_cost, fuel_surcharge, other_cost) IS NOT NULL AND currency IS NULL,
            'no_currency', NULL),
        if(event_ts_utc > ingest_ts_ist - INTERVAL 330 MINUTE, 'future_event', NULL)
    ) AS failed, is_valid = 1 AND failed != '' AS changed
    FROM raw_deliveries
)
SELECT
    raw_delivery_id,
    if(changed, 0, is_valid) AS is_valid,
    if(changed, failed, validation_notes) AS validation_notes,
    changed
FROM checked
