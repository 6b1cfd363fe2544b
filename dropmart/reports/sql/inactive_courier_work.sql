SELECT
    courier_id,
    count(*) AS events,
    count(DISTINCT delivery_id) AS deliveries,
    min(event_ts_utc) AS first_event_ts,
    max(event_ts_utc) AS last_event_ts
FROM deliveries AS work
WHERE 0 = (
    SELECT first(is_active ORDER BY changed_utc DESC, update_no DESC)
    FROM courier_updates AS edit
    WHERE edit.courier_id = work.courier_id AND edit.changed_utc <= work.event_ts_utc
)
GROUP BY courier_id
