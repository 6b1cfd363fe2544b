WITH judged AS (
    SELECT
        strftime(promised_drop_utc, '%Y%m%d')::INT AS date_key,
        is_valid = 1 AS was_valid,
        NOT coalesce(
            least(distance_km, base_cost, fuel_surcharge, other_cost) < 0
                OR (status = 'delivered' AND actual_drop_utc IS NULL),
            false
        ) AS now_valid,
        actual_drop_utc <= promised_drop_utc AS on_time,
        coalesce(base_cost, 0) + coalesce(fuel_surcharge, 0) + coalesce(other_cost, 0) AS cost
    FROM raw_deliveries
)
SELECT
    date_key,
    count(*) FILTER (was_valid) AS facts_before,
    count(*) FILTER (NOT now_valid) AS withdrawn,
    count(*) FILTER (NOT was_valid) AS admitted,
    count(*) FILTER (now_valid) AS facts_after,
    count(*) FILTER (now_valid AND on_time) AS on_time_after,
    coalesce(sum(cost) FILTER (now_valid), 0)::DECIMAL(25, 2) AS cost_after
FROM judged
WHERE was_valid OR now_valid
GROUP BY date_key
