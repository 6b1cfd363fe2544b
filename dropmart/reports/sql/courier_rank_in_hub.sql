SELECT
    hub_id,
    courier_id,
    count(*) AS drops,
    (round(10000 * sum(is_on_time) / count(*)) / 100)::DECIMAL(5, 2) AS on_time_rate_pct,
    (round(10000 * sum(sum(is_on_time)) OVER hub / sum(count(*)) OVER hub) / 100)::DECIMAL(5, 2)
        AS hub_rate_pct,
    rank() OVER (hub ORDER BY on_time_rate_pct DESC) AS rank_in_hub
FROM deliveries
WHERE event_type = 'drop' AND hub_id IS NOT NULL AND courier_id IS NOT NULL
GROUP BY hub_id, courier_id
WINDOW hub AS (PARTITION BY hub_id)
