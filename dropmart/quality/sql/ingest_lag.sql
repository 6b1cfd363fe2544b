WITH events AS (
    SELECT 'orders' AS table_name, * FROM raw_orders
    UNION ALL BY NAME
    SELECT 'deliveries' AS table_name, * FROM raw_deliveries
),
lags AS (
    SELECT *, date_sub('millisecond', event_ts_utc, ingest_ts_ist - INTERVAL 330 MINUTE) AS lag_ms
    FROM events
)
SELECT
    table_name,
    src_system,
    ingest_ts_ist::DATE AS ingest_day,
    count(*) AS events,
    count(*) FILTER (lag_ms < 0) AS negative_lag,
    count(*) FILTER (lag_ms > 3600000) AS over_hour,
    count(*) FILTER (lag_ms > 86400000) AS over_day,
    quantile_disc(lag_ms, 0.5) AS median_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY table_name, src_system, ingest_day
