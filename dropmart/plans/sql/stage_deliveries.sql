SELECT
    delivery_id, order_id, courier_id, hub_id, status, promised_drop_utc, actual_drop_utc,
    distance_km, base_cost, fuel_surcharge, other_cost, currency
FROM deliveries
