SELECT
    hub_id,
    currency,
    CASE WHEN distance_km < 3 THEN 'short' WHEN distance_km < 8 THEN 'medium' ELSE 'long' END
        AS band,
    count(*) AS deliveries,
    sum(distance_km)::DECIMAL(25, 3) AS total_km,
    sum(total_cost)::DECIMAL(25, 2) AS total_cost,
    (round(100000 * sum(total_cost) / (1000 * sum(distance_km))) / 100)::DECIMAL(25, 2)
        AS cost_per_km,
    (round(1000000 * coalesce(sum(fuel_surcharge), 0) / nullif(100 * sum(total_cost), 0)) / 100)
        ::DECIMAL(25, 2) AS fuel_pct
FROM final_bills
WHERE distance_km > 0
GROUP BY hub_id, currency, band
