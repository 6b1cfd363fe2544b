SELECT DISTINCT ON (order_id)
    order_id,
    event_ts_utc AS latest_event_ts,
    event_type AS last_event_type,
    customer_id, store_id, order_value, payment_method, promised_eta_min,
    count(*) OVER (PARTITION BY order_id) AS events,
    bool_or(event_type = 'cancel') OVER (PARTITION BY order_id) AS is_cancelled
FROM valid_orders
ORDER BY event_ts_utc DESC, raw_order_id DESC
