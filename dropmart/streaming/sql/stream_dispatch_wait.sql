SELECT
    raw_order_id,
    raw_delivery_id,
    created.order_id,
    delivery_id,
    date_sub('second', created.event_ts_utc, assigned.event_ts_utc) AS wait_seconds
FROM (SELECT * FROM valid_orders WHERE event_type = 'create') AS created
LEFT JOIN (SELECT * FROM deliveries WHERE event_type = 'assign') AS assigned
    ON assigned.order_id = created.order_id
    AND assigned.event_ts_utc >= created.event_ts_utc
    AND assigned.event_ts_utc <= created.event_ts_utc + INTERVAL 60 MINUTE
