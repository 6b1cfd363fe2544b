SELECT
    request_no,
    count(raw_delivery_id) AS row_count,
    sum(base_cost)::DECIMAL(25, 2) AS base_cost_sum
FROM (VALUES (1), (2), (3)) AS requests (request_no)
LEFT JOIN deliveries ON request_no = 3 OR ingest_ts_ist < TIMESTAMP '2025-01-15'
GROUP BY request_no
