SELECT
    min(order_id) OVER same_order AS order_id,
    event_ts_utc AS latest_event_ts,
    customer_id, store_id, order_value, payment_method, promised_eta_min
FROM valid_orders
WINDOW same_order AS (PARTITION BY lower(strip_accents(valid_orders.order_id)))
QUALIFY row_number() OVER (same_order ORDER BY event_ts_utc DESC, raw_order_id DESC) = 1
