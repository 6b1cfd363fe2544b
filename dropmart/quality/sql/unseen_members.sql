(SELECT 'dim_hub' AS table_name, member_hub_id AS member_id FROM hub_members
    EXCEPT SELECT 'dim_hub', hub_id FROM dim_hub)
UNION ALL
(SELECT 'dim_courier', member_courier_id FROM courier_members
    EXCEPT SELECT 'dim_courier', courier_id FROM dim_courier)
