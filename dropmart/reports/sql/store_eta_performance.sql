WITH arrivals AS (
    SELECT order_id, min(actual_drop_utc) AS delivered_at
    FROM deliveries
    WHERE status = 'delivered'
    GROUP BY order_id
)
SELECT
    store_id,
    count(*) AS total_orders,
    count(delivered_at) AS delivered_orders,
    count(*) FILTER (delivered_at <= event_ts_utc + to_minutes(promised_eta_min)) AS within_eta,
    (round(100 * sum(date_sub('minute', event_ts_utc, delivered_at)) / delivered_orders) / 100)
        ::DECIMAL(15, 2) AS avg_minutes
FROM placed_orders
LEFT JOIN arrivals USING (order_id)
GROUP BY store_id
