SELECT
    ['month_hub', 'month', 'hub', 'all'][grouping(month_start, hub_id) + 1] AS grain,
    month_start,
    hub_id,
    count(*) AS total_deliveries,
    sum(is_on_time)::BIGINT AS on_time_deliveries,
    (round(10000 * sum(is_on_time) / count(*)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct,
    (round(100 * sum(delay_minutes) / count(delay_minutes)) / 100)::DECIMAL(15, 2)
        AS avg_delay_minutes,
    (round(100 * sum(total_cost) / count(*)) / 100)::DECIMAL(15, 2) AS avg_delivery_cost
FROM (SELECT *, date_trunc('month', full_date)::DATE AS month_start FROM respelt_deliveries)
GROUP BY CUBE (month_start, hub_id)
HAVING count(*) > 0
