WITH lines AS (
    SELECT raw_order_id, order_id, unnest(items) AS item, generate_subscripts(items, 1) AS line_no
    FROM (SELECT *, json_extract(payload_json, '$.items[*]') AS items FROM valid_orders)
),
texts AS (
    SELECT *,
        if(json_type(item, '$.sku') = 'VARCHAR', item ->> '$.sku', NULL) AS sku,
        if(json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), item ->> '$.qty', NULL)
            AS qty_text,
        if(json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), item ->> '$.price', NULL)
            AS price_text
    FROM lines
)
SELECT
    raw_order_id,
    line_no::INT AS line_no,
    order_id,
    sku,
    if(qty_text::DOUBLE % 1 = 0, try_cast(qty_text::DOUBLE AS INT), NULL) AS qty,
    try_cast(price_text AS DECIMAL(12, 2)) AS price
FROM texts
