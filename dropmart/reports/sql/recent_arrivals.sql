SELECT 'orders' AS table_name, raw_order_id AS raw_id,
    order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_orders
UNION ALL
SELECT 'deliveries', raw_delivery_id, order_id, event_type, event_ts_utc, ingest_ts_ist
FROM raw_deliveries
ORDER BY ingest_ts_ist DESC, table_name, raw_id
LIMIT 10
