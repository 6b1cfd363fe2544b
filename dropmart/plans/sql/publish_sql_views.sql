SELECT 'vw_recent_raw' AS view_name, count(*) AS row_count, count(*) AS events
FROM (SELECT 1 FROM raw_orders UNION ALL SELECT 1 FROM raw_deliveries)
UNION ALL
SELECT 'vw_delivery_metrics', count(*), count(*) FROM deliveries
UNION ALL
SELECT 'vw_kpi_by_courier', count(DISTINCT courier_match), count(courier_match) FROM deliveries
UNION ALL
SELECT 'vw_kpi_daily', count(DISTINCT full_date), count(*)
FROM deliveries JOIN calendar USING (full_date)
UNION ALL
SELECT 'vw_kpi_daily_by_hub', count(DISTINCT (full_date, hub_match)), count(*)
FROM deliveries JOIN calendar USING (full_date)
WHERE hub_id IS NOT NULL
