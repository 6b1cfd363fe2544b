SELECT
    raw_delivery_id, order_id, delivery_id, status, base_cost, fuel_surcharge, other_cost,
    event_ts_utc, ingest_ts_ist
FROM raw_deliveries
ORDER BY raw_delivery_id DESC
LIMIT 30
