SELECT
    raw_delivery_id,
    hub_id IS NOT NULL
        AND hub_match NOT IN (SELECT lower(strip_accents(hub_id)) FROM dim_hub) AS new_hub,
    courier_id IS NOT NULL
        AND courier_match NOT IN (SELECT lower(strip_accents(courier_id)) FROM dim_courier)
        AS new_courier,
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    delay_minutes, is_on_time, total_cost
FROM deliveries
