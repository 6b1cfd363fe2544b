WITH bills AS (
    SELECT DISTINCT ON (delivery_id) *
    FROM deliveries
    WHERE base_cost IS NOT NULL AND distance_km > 0
    ORDER BY event_ts_utc DESC, raw_delivery_id DESC
)
SELECT
    hub_id,
    currency,
    count(*) AS deliveries,
    if(count(DISTINCT distance_km) > 1, regr_intercept(base_cost, distance_km), NULL) AS fixed_fee,
    if(count(DISTINCT distance_km) > 1, regr_slope(base_cost, distance_km), NULL) AS rate_per_km,
    avg(base_cost) AS mean_cost
FROM bills
GROUP BY hub_id, currency
