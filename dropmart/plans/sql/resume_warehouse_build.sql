SELECT
    member_hub_id AS hub_id,
    count(*) AS fact_rows,
    sum(is_on_time)::BIGINT AS on_time_rows,
    count(DISTINCT courier_match) AS couriers,
    sum(total_cost)::DECIMAL(25, 2) AS total_cost
FROM deliveries
LEFT JOIN hub_members USING (hub_match)
GROUP BY member_hub_id
