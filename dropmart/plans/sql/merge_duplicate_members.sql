WITH given AS (
    SELECT 'hub' AS member_kind, hub_id AS id, is_active FROM dim_hub
    UNION ALL
    SELECT 'courier', courier_id, is_active FROM dim_courier
),

used AS (
    SELECT member_kind, lower(strip_accents(id)) AS id_match, min(id) AS id, count(*) AS facts
    FROM (
        SELECT unnest(['hub', 'courier']) AS member_kind, unnest([hub_id, courier_id]) AS id
        FROM deliveries
    )
    WHERE id IS NOT NULL
    GROUP BY member_kind, id_match
),

members AS (
    SELECT
        member_kind,
        trim(id_match, ' ') AS merged_match,
        coalesce(known.id, used.id) AS member_id,
        known.id IS NOT NULL AS is_given,
        coalesce(is_active, 1) AS was_active,
        coalesce(facts, 0) AS facts_before
    FROM (SELECT *, lower(strip_accents(id)) AS id_match FROM given) AS known
    FULL JOIN used USING (member_kind, id_match)
),

grouped AS (
    SELECT *,
        first_value(member_id) OVER (
            PARTITION BY member_kind, merged_match
            ORDER BY is_given DESC, facts_before DESC, member_id
        ) AS survivor_id,
        sum(facts_before) OVER (PARTITION BY member_kind, merged_match)::BIGINT AS group_facts
    FROM members
)

SELECT
    member_kind,
    member_id,
    survivor_id,
    if(member_id = survivor_id, was_active, 0) AS is_active,
    facts_before,
    if(member_id = survivor_id, group_facts, 0) AS facts_after
FROM grouped
