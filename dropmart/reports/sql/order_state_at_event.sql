SELECT DISTINCT ON (raw_delivery_id)
    raw_delivery_id,
    deliveries.order_id,
    raw_order_id,
    state.event_type AS order_event_type,
    order_value, payment_method, promised_eta_min
FROM deliveries
LEFT JOIN valid_orders AS state
    ON state.order_id = deliveries.order_id AND state.event_ts_utc <= deliveries.event_ts_utc
ORDER BY state.event_ts_utc DESC, raw_order_id DESC
