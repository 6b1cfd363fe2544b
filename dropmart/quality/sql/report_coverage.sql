SELECT
    (SELECT min(full_date) FROM calendar) AS start_dt,
    (SELECT max(full_date) FROM calendar) AS end_dt,
    count(*) AS events,
    count(*) - count(full_date) AS without_promise,
    count(full_date) - count(date_key) AS beyond_calendar,
    count(*) - count(hub_id) AS without_hub,
    count(*) - count(courier_id) AS without_courier
FROM deliveries
LEFT JOIN calendar USING (full_date)
