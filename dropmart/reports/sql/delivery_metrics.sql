SELECT
    delivery_id, order_id, courier_id, hub_id, status, promised_drop_utc, actual_drop_utc,
    delay_minutes, is_on_time, total_cost, currency
FROM deliveries
