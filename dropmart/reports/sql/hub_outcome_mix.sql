WITH last_known AS (
    SELECT
        arg_max(hub_id, (event_ts_utc, raw_delivery_id)) AS hub_id,
        arg_max(status, (event_ts_utc, raw_delivery_id)) AS status
    FROM deliveries
    GROUP BY delivery_id
)
SELECT
    hub_id,
    count(*) AS attempts,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'returned') AS returned,
    attempts - delivered - failed - returned AS other_status,
    (round(10000 * (failed + returned) / attempts) / 100)::DECIMAL(5, 2) AS failure_pct
FROM last_known
GROUP BY hub_id
