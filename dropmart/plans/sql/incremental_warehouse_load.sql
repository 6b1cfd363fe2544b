WITH facts AS (
    SELECT *, if(ingest_ts_ist < TIMESTAMP '2025-01-15', 1, 2) AS run FROM deliveries
),
days AS (
    SELECT run, unnest(generate_series(
        min(full_date),
        greatest(min(full_date), max(coalesce(actual_drop_utc, promised_drop_utc))::DATE),
        INTERVAL 1 DAY
    )) AS d
    FROM facts
    GROUP BY run
),
additions AS (
    SELECT 'fact' AS kind, run AS run_no FROM facts
    UNION ALL
    SELECT 'hub', min(run)
    FROM facts
    ANTI JOIN dim_hub AS known ON lower(strip_accents(known.hub_id)) = hub_match
    WHERE hub_match IS NOT NULL
    GROUP BY hub_match
    UNION ALL
    SELECT 'courier', min(run)
    FROM facts
    ANTI JOIN dim_courier AS known ON lower(strip_accents(known.courier_id)) = courier_match
    WHERE courier_match IS NOT NULL
    GROUP BY courier_match
    UNION ALL
    SELECT 'day', min(run) FROM days GROUP BY d
)
SELECT
    run_no,
    count(*) FILTER (kind = 'fact') AS new_facts,
    count(*) FILTER (kind = 'hub') AS new_hubs,
    count(*) FILTER (kind = 'courier') AS new_couriers,
    count(*) FILTER (kind = 'day') AS new_days,
    (sum(new_facts) OVER (ORDER BY run_no))::BIGINT AS fact_rows
FROM (VALUES (1), (2)) AS runs (run_no)
LEFT JOIN additions USING (run_no)
GROUP BY run_no
