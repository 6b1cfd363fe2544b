WITH inside_calendar AS (
    SELECT *
    FROM loaded_deliveries
    WHERE full_date <= (SELECT greatest(min(full_date), max(drop_date)) FROM loaded_deliveries)
)
SELECT 'vw_recent_raw' AS view_name, count(*) AS row_count, count(*) AS events
FROM (
    SELECT 1 FROM raw_orders UNION ALL SELECT 1 FROM landed_orders
    UNION ALL SELECT 1 FROM raw_deliveries UNION ALL SELECT 1 FROM landed_deliveries
)
UNION ALL
SELECT 'vw_delivery_metrics', count(*), count(*) FROM loaded_deliveries
UNION ALL
SELECT 'vw_kpi_by_courier', count(DISTINCT courier_match), count(courier_match)
FROM loaded_deliveries
UNION ALL
SELECT 'vw_kpi_daily', count(DISTINCT full_date), count(*) FROM inside_calendar
UNION ALL
SELECT 'vw_kpi_daily_by_hub', count(DISTINCT (full_date, hub_match)), count(*)
FROM inside_calendar
WHERE hub_id IS NOT NULL
