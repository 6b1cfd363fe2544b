WITH weeks AS (
    SELECT
        hub_id,
        date_trunc('week', full_date)::DATE AS monday,
        count(*) AS total_deliveries,
        (round(10000 * sum(is_on_time) / count(*)) / 100)::DECIMAL(5, 2) AS rate
    FROM respelt_deliveries
    WHERE hub_id IS NOT NULL AND full_date IS NOT NULL
    GROUP BY hub_id, monday
)
SELECT
    this.hub_id,
    isoyear(this.monday)::INT AS iso_year,
    week(this.monday)::INT AS iso_week,
    this.total_deliveries,
    this.rate AS on_time_rate_pct,
    (this.rate - previous.rate)::DECIMAL(5, 2) AS rate_change
FROM weeks AS this
LEFT JOIN weeks AS previous ON previous.hub_id = this.hub_id AND previous.monday = this.monday - 7
