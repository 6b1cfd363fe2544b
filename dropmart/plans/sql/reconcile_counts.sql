SELECT count(*) AS staging_rows, count(*) AS fact_rows FROM deliveries
