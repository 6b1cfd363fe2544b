WITH timed_drops AS (
    SELECT *, promised_drop_utc + INTERVAL 330 MINUTE AS promised
    FROM deliveries
    WHERE event_type = 'drop' AND delay_minutes IS NOT NULL
)
SELECT
    day_of_week,
    hour_of_day,
    count(promised) AS drops,
    count(*) FILTER (actual_drop_utc > promised_drop_utc) AS late_drops,
    (round(10000 * late_drops / nullif(drops, 0)) / 100)::DECIMAL(5, 2) AS late_pct,
    (round(100 * sum(delay_minutes) / drops) / 100)::DECIMAL(15, 2) AS avg_delay_minutes
FROM (SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS hour_of_day FROM range(168) t (n))
LEFT JOIN timed_drops ON isodow(promised) = day_of_week AND hour(promised) = hour_of_day
GROUP BY day_of_week, hour_of_day
