SELECT
    delivery_id, hub_id, currency, total_cost,
    quantile_disc(total_cost, 0.25) OVER peers AS q1,
    quantile_disc(total_cost, 0.75) OVER peers AS q3
FROM final_bills
WINDOW peers AS (PARTITION BY hub_id, currency)
QUALIFY total_cost > q3 + 3 * (q3 - q1) OR total_cost < q1 - 3 * (q3 - q1)
