SELECT DISTINCT ON (delivery_id)
    delivery_id,
    event_ts_utc AS last_event_ts,
    event_type AS last_event_type,
    order_id, courier_id, hub_id, status,
    count(*) OVER (PARTITION BY delivery_id) AS events
FROM deliveries
ORDER BY event_ts_utc DESC, raw_delivery_id DESC
