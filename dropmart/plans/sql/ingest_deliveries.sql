SELECT * FROM landed_deliveries
