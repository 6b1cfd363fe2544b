SELECT
    order_id,
    delivery_id,
    if(order_id IN (SELECT order_id FROM raw_orders), 'invalid_order', 'unknown_order') AS reason,
    count(*) AS events,
    min(event_ts_utc) AS first_event_ts
FROM deliveries
ANTI JOIN valid_orders USING (order_id)
GROUP BY order_id, delivery_id
