WITH outcomes AS (
    SELECT DISTINCT 'raw_orders' AS log_name, src_system, message_no,
        message_no IN (SELECT message_no FROM landed_orders) AS is_landed,
        message_no IN (SELECT message_no FROM broken_values WHERE feed = 'orders') AS is_broken
    FROM order_feed
    UNION ALL
    SELECT DISTINCT 'raw_deliveries', src_system, message_no,
        message_no IN (SELECT message_no FROM landed_deliveries),
        message_no IN (SELECT message_no FROM broken_values WHERE feed = 'deliveries')
    FROM delivery_feed
)
SELECT
    log_name,
    src_system,
    count(*) AS messages,
    count(*) FILTER (is_landed) AS landed,
    count(*) FILTER (NOT is_landed AND NOT is_broken) AS duplicates,
    count(*) FILTER (is_broken) AS refused
FROM outcomes
GROUP BY log_name, src_system
