SELECT
    full_date,
    count(*) FILTER (is_early) AS total_before,
    count(*) AS total_after,
    count(*) FILTER (is_early AND is_on_time = 1) AS on_time_before,
    count(*) FILTER (is_on_time = 1) AS on_time_after,
    (round(10000 * on_time_before / total_before) / 100)::DECIMAL(5, 2) AS rate_before,
    (round(10000 * on_time_after / total_after) / 100)::DECIMAL(5, 2) AS rate_after
FROM (SELECT *, ingest_ts_ist < TIMESTAMP '2025-02-01' AS is_early FROM deliveries)
WHERE full_date IS NOT NULL
GROUP BY full_date
HAVING total_before > 0 AND total_after > total_before
