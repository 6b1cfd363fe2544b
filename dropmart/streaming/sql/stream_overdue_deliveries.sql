WITH watched AS (
    SELECT
        delivery_id,
        min(promised_drop_utc) + INTERVAL 30 MINUTE AS deadline,
        min(event_ts_utc) FILTER (event_type = 'drop') AS dropped_at,
        (SELECT max(event_ts_utc) FROM deliveries) AS clock
    FROM deliveries
    GROUP BY delivery_id
)
SELECT
    delivery_id,
    deadline,
    dropped_at,
    if(dropped_at IS NULL, 'open', 'dropped_late') AS alert_state,
    date_sub('minute', deadline, coalesce(dropped_at, clock)) AS overdue_minutes
FROM watched
WHERE deadline < clock AND (dropped_at IS NULL OR dropped_at > deadline)
