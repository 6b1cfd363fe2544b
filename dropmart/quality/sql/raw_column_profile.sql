WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_deliveries)
    UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cell_column) AS row_count,
    count(cell_column) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_chars
FROM (DESCRIBE raw_deliveries)
LEFT JOIN cells ON cell_column = column_name
GROUP BY column_name, column_type
