SELECT * EXCLUDE (raw_delivery_id) FROM landed_deliveries
