SELECT courier_id, courier_name, is_active, false AS is_new
FROM dim_courier
UNION ALL
SELECT member_courier_id, NULL, 1, true
FROM courier_members
WHERE member_courier_id NOT IN (SELECT courier_id FROM dim_courier)
