WITH cancellations AS (
    SELECT order_id, min(event_ts_utc) AS cancelled_at
    FROM valid_orders
    WHERE event_type = 'cancel'
    GROUP BY order_id
)
SELECT
    order_id,
    delivery_id,
    cancelled_at,
    count(*) AS events_after,
    count(*) FILTER (status = 'delivered') > 0 AS was_delivered,
    last(total_cost ORDER BY event_ts_utc, raw_delivery_id) FILTER (has_cost) AS total_cost,
    last(currency ORDER BY event_ts_utc, raw_delivery_id) FILTER (has_cost) AS currency
FROM deliveries
JOIN cancellations USING (order_id)
WHERE event_ts_utc > cancelled_at
GROUP BY order_id, delivery_id, cancelled_at
