WITH attempts AS (
    SELECT
        order_id,
        bool_or(status = 'delivered') AS delivered,
        min(actual_drop_utc) FILTER (status = 'delivered') AS delivered_at,
        last(total_cost ORDER BY event_ts_utc, raw_delivery_id) FILTER (has_cost) AS bill
    FROM deliveries
    GROUP BY order_id, delivery_id
),
known AS (
    SELECT order_id, bool_or(event_type = 'cancel') AS cancelled FROM valid_orders GROUP BY order_id
)
SELECT
    known.order_id,
    count(attempts.order_id) AS attempts,
    min(delivered_at) AS delivered_at,
    CASE
        WHEN bool_or(delivered) THEN 'delivered'
        WHEN cancelled THEN 'cancelled'
        WHEN count(attempts.order_id) = 0 THEN 'undispatched'
        ELSE 'undelivered'
    END AS outcome,
    coalesce(sum(bill), 0)::DECIMAL(25, 2) AS delivery_cost
FROM known
LEFT JOIN attempts ON attempts.order_id = known.order_id
GROUP BY known.order_id, cancelled
