WITH events AS (
    SELECT 'orders' AS table_name, * FROM raw_orders
    UNION ALL BY NAME
    SELECT 'deliveries' AS table_name, * FROM raw_deliveries
)
SELECT
    table_name,
    src_system,
    member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS events,
    min(event_ts_utc) AS first_seen,
    max(event_ts_utc) AS last_seen
FROM events, LATERAL json_each(payload_json) AS member
WHERE json_type(payload_json) = 'OBJECT'
GROUP BY ALL
