SELECT
    delivery_id,
    member_hub_id AS hub_id,
    member_courier_id AS courier_id,
    delay_minutes, is_on_time, total_cost
FROM deliveries
JOIN hub_members USING (hub_match)
JOIN courier_members USING (courier_match)
