SELECT
    delivery_id,
    count(*) AS events,
    min(event_ts_utc) FILTER (event_type = 'assign') AS assigned_at,
    min(event_ts_utc) FILTER (event_type = 'pickup') AS picked_up_at,
    min(event_ts_utc) FILTER (event_type = 'drop') AS dropped_at,
    min(event_ts_utc) FILTER (event_type = 'cost_posted') AS cost_posted_at,
    arg_max(courier_id, (event_ts_utc, raw_delivery_id)) AS courier_id,
    arg_max(status, (event_ts_utc, raw_delivery_id)) AS status,
    date_sub('second', assigned_at, picked_up_at) AS wait_seconds,
    date_sub('second', picked_up_at, dropped_at) AS ride_seconds
FROM deliveries
GROUP BY delivery_id
