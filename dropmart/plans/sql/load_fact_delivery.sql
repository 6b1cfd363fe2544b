SELECT
    raw_delivery_id AS fact_id,
    delivery_id,
    order_id,
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    status, delay_minutes, is_on_time, total_cost, currency,
    member_hub_id AS hub_id,
    member_courier_id AS courier_id
FROM deliveries
LEFT JOIN hub_members USING (hub_match)
LEFT JOIN courier_members USING (courier_match)
