WITH days AS (
    SELECT
        hub_id,
        unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM respelt_deliveries
    WHERE hub_id IS NOT NULL
    GROUP BY hub_id
)
SELECT
    days.hub_id,
    days.full_date,
    count(*) FILTER (events.full_date = days.full_date) AS total_deliveries,
    count(events.full_date) AS total_7d,
    count(*) FILTER (is_on_time = 1) AS on_time_7d,
    (round(10000 * on_time_7d / nullif(total_7d, 0)) / 100)::DECIMAL(5, 2) AS on_time_rate_7d
FROM days
LEFT JOIN respelt_deliveries AS events
    ON events.hub_id = days.hub_id
    AND events.full_date BETWEEN days.full_date - 6 AND days.full_date
GROUP BY days.hub_id, days.full_date
