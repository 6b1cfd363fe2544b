SELECT raw_order_id, order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_orders
ORDER BY raw_order_id DESC
LIMIT 20
