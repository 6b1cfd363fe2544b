SELECT * EXCLUDE (raw_order_id) FROM landed_orders
