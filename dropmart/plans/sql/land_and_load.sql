WITH events AS (
    SELECT
        lower(strip_accents(hub_id)) AS hub,
        lower(strip_accents(courier_id)) AS courier,
        promised_drop_utc::DATE AS promised,
        coalesce(actual_drop_utc, promised_drop_utc)::DATE AS dropped
    FROM (SELECT * FROM raw_deliveries UNION ALL BY NAME SELECT * FROM landed_deliveries)
    WHERE is_valid = 1
)
SELECT
    count(*) AS new_facts,
    count(DISTINCT hub) FILTER (hub NOT IN (SELECT lower(strip_accents(hub_id)) FROM dim_hub))
        AS new_hubs,
    count(DISTINCT courier)
        FILTER (courier NOT IN (SELECT lower(strip_accents(courier_id)) FROM dim_courier))
        AS new_couriers,
    coalesce(greatest(max(dropped), min(promised)) - min(promised) + 1, 0) AS new_days,
    count(*) AS fact_rows
FROM events
