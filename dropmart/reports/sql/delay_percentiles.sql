SELECT
    hub_id,
    count(*) AS events,
    quantile_disc(delay_minutes, 0.5) AS p50,
    quantile_disc(delay_minutes, 0.9) AS p90,
    quantile_disc(delay_minutes, 0.99) AS p99,
    max(delay_minutes) AS max_delay
FROM deliveries
WHERE delay_minutes IS NOT NULL
GROUP BY hub_id
