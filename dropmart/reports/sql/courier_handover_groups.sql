WITH RECURSIVE links AS (
    SELECT DISTINCT one.courier_id, other.courier_id AS partner
    FROM deliveries AS one
    JOIN deliveries AS other USING (delivery_id)
    WHERE one.courier_id IS NOT NULL AND other.courier_id IS NOT NULL
),
reachable AS (
    SELECT courier_id, partner FROM links
    UNION
    SELECT reachable.courier_id, links.partner
    FROM reachable
    JOIN links ON links.courier_id = reachable.partner
)
SELECT courier_id, min(partner) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY courier_id
