WITH edits AS (
    SELECT DISTINCT ON (courier_id, changed_utc) * FROM courier_updates ORDER BY update_no DESC
),
changes AS (
    SELECT *
    FROM edits
    WINDOW in_order AS (PARTITION BY courier_id ORDER BY changed_utc)
    QUALIFY is_active IS DISTINCT FROM lag(is_active) OVER in_order
        OR courier_name IS DISTINCT FROM lag(courier_name) OVER in_order
)
SELECT
    courier_id,
    (row_number() OVER in_order)::INT AS version_no,
    courier_name,
    is_active,
    changed_utc AS valid_from,
    lead(changed_utc) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY courier_id ORDER BY changed_utc)
