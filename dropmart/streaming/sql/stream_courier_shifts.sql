WITH marked AS (
    SELECT *, event_ts_utc >= INTERVAL 120 MINUTE
        + lag(event_ts_utc) OVER (PARTITION BY courier_id ORDER BY event_ts_utc) AS after_break
    FROM deliveries
    WHERE courier_id IS NOT NULL AND event_type != 'cost_posted'
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY courier_id ORDER BY event_ts_utc) AS shift
    FROM marked
)
SELECT
    courier_id,
    min(event_ts_utc) AS shift_start,
    max(event_ts_utc) AS shift_end,
    count(*) AS events,
    count(*) FILTER (event_type = 'drop') AS drops
FROM numbered
GROUP BY courier_id, shift
