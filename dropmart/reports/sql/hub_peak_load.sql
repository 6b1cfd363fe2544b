WITH spans AS (
    SELECT
        first(hub_id ORDER BY event_ts_utc, raw_delivery_id) FILTER (event_type = 'assign') AS hub,
        min(event_ts_utc) FILTER (event_type = 'assign') AS opened_at,
        min(event_ts_utc) FILTER (event_type = 'drop') AS closed_at
    FROM deliveries
    GROUP BY delivery_id
    HAVING hub IS NOT NULL AND opened_at < closed_at
),
openings AS (
    SELECT hub, opened_at, (
        SELECT count(*)
        FROM spans AS other
        WHERE other.hub = this.hub
            AND other.opened_at <= this.opened_at
            AND other.closed_at > this.opened_at
    ) AS now_open
    FROM spans AS this
)
SELECT
    hub AS hub_id,
    opened_at::DATE AS full_date,
    count(*) AS opened,
    max(now_open) AS peak_open,
    first(opened_at ORDER BY now_open DESC, opened_at) AS peak_at
FROM openings
GROUP BY hub, full_date
