SELECT
    hub_id,
    time_bucket(INTERVAL 15 MINUTE, event_ts_utc) - to_minutes(minutes_back) AS window_start,
    count(*) AS drops,
    count(*) FILTER (actual_drop_utc > promised_drop_utc) AS late_drops,
    max(delay_minutes) AS max_delay_minutes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM deliveries)
WHERE event_type = 'drop'
GROUP BY hub_id, window_start
