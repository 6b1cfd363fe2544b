WITH first_drops AS (
    SELECT DISTINCT ON (order_id) order_id, promised_drop_utc, actual_drop_utc
    FROM deliveries
    WHERE status = 'delivered' AND delay_minutes IS NOT NULL
    ORDER BY actual_drop_utc, raw_delivery_id
),
judged AS (
    SELECT
        date_trunc('month', actual_drop_utc)::DATE AS month_start,
        CASE
            WHEN actual_drop_utc <= promised_drop_utc THEN 'on_time'
            WHEN actual_drop_utc <= promised_drop_utc + INTERVAL 15 MINUTE THEN 'late'
            ELSE 'very_late'
        END AS lateness,
        EXISTS (
            SELECT 1
            FROM placed_orders AS other
            WHERE other.customer_id = this.customer_id
                AND other.order_id != this.order_id
                AND other.event_ts_utc > actual_drop_utc
                AND other.event_ts_utc <= actual_drop_utc + INTERVAL 30 DAY
        ) AS came_back
    FROM placed_orders AS this
    JOIN first_drops USING (order_id)
    WHERE customer_id IS NOT NULL
)
SELECT
    month_start,
    lateness,
    count(*) AS total_orders,
    count(*) FILTER (came_back) AS reordered,
    (round(10000 * reordered / total_orders) / 100)::DECIMAL(5, 2) AS reorder_pct
FROM judged
GROUP BY month_start, lateness
