WITH spellings AS (
    SELECT 'hub' AS id_kind, hub_id AS spelling, count(*) AS events
    FROM raw_deliveries
    GROUP BY hub_id
    UNION ALL
    SELECT 'courier', courier_id, count(*) FROM raw_deliveries GROUP BY courier_id
)
SELECT *, first(spelling) OVER (alike ORDER BY events DESC, spelling) AS usual_spelling
FROM spellings
WHERE spelling IS NOT NULL
WINDOW alike AS (PARTITION BY id_kind, lower(strip_accents(trim(spelling, ' '))))
QUALIFY count(*) OVER alike > 1
