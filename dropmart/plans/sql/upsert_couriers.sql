WITH last_edits AS (
    SELECT
        min(courier_id) AS courier_id,
        first(courier_name ORDER BY update_no DESC) AS courier_name,
        first(is_active ORDER BY update_no DESC) AS is_active
    FROM courier_updates
    GROUP BY lower(strip_accents(courier_updates.courier_id))
)
SELECT
    coalesce(known.courier_id, edit.courier_id) AS courier_id,
    if(edit.courier_id IS NULL, known.courier_name, edit.courier_name) AS courier_name,
    coalesce(edit.is_active, known.is_active) AS is_active,
    CASE
        WHEN known.courier_id IS NULL THEN 'inserted'
        WHEN edit.courier_id IS NULL THEN 'unchanged'
        WHEN edit.courier_name IS DISTINCT FROM known.courier_name THEN 'updated'
        WHEN edit.is_active != known.is_active THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM dim_courier AS known
FULL JOIN last_edits AS edit
    ON lower(strip_accents(known.courier_id)) = lower(strip_accents(edit.courier_id))
