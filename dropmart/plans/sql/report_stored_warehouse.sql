SELECT
    report,
    min(id) AS member_id,
    count(*) AS total_deliveries,
    (round(10000 * sum(is_on_time) / count(*)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct,
    (round(100 * sum(delay_minutes) / count(delay_minutes)) / 100)::DECIMAL(15, 2)
        AS avg_delay_minutes,
    (round(100 * sum(total_cost) / count(*)) / 100)::DECIMAL(15, 2) AS avg_delivery_cost
FROM (
    SELECT *,
        unnest(['overall', 'hub', 'courier']) AS report,
        unnest([NULL, hub_id, courier_id]) AS id
    FROM loaded_deliveries
)
GROUP BY report, lower(strip_accents(id))
