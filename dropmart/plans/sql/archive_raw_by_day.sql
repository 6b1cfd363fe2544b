SELECT
    event_ts_utc::DATE AS event_day,
    count(*) AS row_count,
    min(raw_delivery_id) AS min_raw_id,
    max(raw_delivery_id) AS max_raw_id,
    max(ingest_ts_ist) AS last_ingest_ts,
    sum(length(payload_json))::BIGINT AS payload_chars
FROM raw_deliveries
GROUP BY event_day
