SELECT hub_id, hub_name, is_active, false AS is_new
FROM dim_hub
UNION ALL
SELECT member_hub_id, NULL, 1, true
FROM hub_members
WHERE member_hub_id NOT IN (SELECT hub_id FROM dim_hub)
