SELECT 'stg_orders' AS table_name, count(DISTINCT lower(strip_accents(order_id))) AS row_count
FROM valid_orders
UNION ALL
SELECT 'stg_deliveries', count(*) FROM deliveries
UNION ALL
SELECT 'dim_hub', count(*)
FROM (SELECT hub_id FROM dim_hub UNION SELECT member_hub_id FROM hub_members)
UNION ALL
SELECT 'dim_courier', count(*)
FROM (SELECT courier_id FROM dim_courier UNION SELECT member_courier_id FROM courier_members)
UNION ALL
SELECT 'dim_date', count(*) FROM calendar
UNION ALL
SELECT 'fact_delivery', count(*) FROM deliveries
