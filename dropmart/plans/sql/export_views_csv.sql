SELECT
    full_date,
    member_hub_id AS hub_id,
    count(*) AS total_deliveries,
    sum(is_on_time)::BIGINT AS on_time_deliveries,
    (round(10000 * sum(is_on_time) / count(*)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct,
    (round(100 * sum(delay_minutes) / count(delay_minutes)) / 100)::DECIMAL(15, 2)
        AS avg_delay_minutes,
    (round(100 * sum(total_cost) / count(*)) / 100)::DECIMAL(15, 2) AS avg_delivery_cost
FROM deliveries
JOIN hub_members USING (hub_match)
JOIN calendar USING (full_date)
GROUP BY full_date, member_hub_id
