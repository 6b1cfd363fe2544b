WITH fields AS (
    SELECT *, '$.' || field_name AS path,
        field_name IN ('base_cost', 'fuel_surcharge', 'other_cost') AS is_amount
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_deliveries)
    UNPIVOT INCLUDE NULLS (column_value FOR field_name IN (
        delivery_id, order_id, courier_id, hub_id, status, currency,
        base_cost, fuel_surcharge, other_cost
    ))
)
SELECT
    raw_delivery_id::BIGINT AS raw_delivery_id,
    field_name,
    if(column_value IS NULL, 'lost', 'differs') AS finding,
    column_value,
    CASE
        WHEN is_amount AND json_type(payload_json, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload_json ->> path)::DECIMAL(38, 2)::VARCHAR
        WHEN NOT is_amount AND json_type(payload_json, path) = 'VARCHAR' THEN payload_json ->> path
    END AS payload_value
FROM fields
WHERE payload_value IS NOT NULL AND payload_value IS DISTINCT FROM column_value
