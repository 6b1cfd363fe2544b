"""Entry points that run a report on the tables in the input folder ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dropmart.operators import calendar, sampling, staging
from dropmart.reports import (
    attempts,
    costs,
    couriers,
    estimates,
    hubs,
    kpis,
    logs,
    orders,
    trends,
)
from dropmart.sources.folders import resolve_output_folder
from dropmart.sources.inputs import read_table, read_tables, read_valid
from dropmart.sources.tables import store


def _read_valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid(spark, data_dir, "raw_deliveries")


def _read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid(spark, data_dir, "raw_orders")


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every valid delivery event with its delay, on-time flag and total cost."""
    return staging.delivery_metrics(_read_valid_deliveries(spark, data_dir))


def preview_metrics(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary rows of delivery metrics, scanning only as much input as needed."""
    return delivery_metrics(spark, data_dir).limit(n)


def fact_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures of every event that has a hub and a courier, using canonical IDs."""
    dimensions = read_tables(spark, data_dir, "dim_hub", "dim_courier")
    return kpis.fact_detail(_read_valid_deliveries(spark, data_dir), *dimensions)


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, on-time rate, mean delay and mean cost in one row."""
    return kpis.kpi_overall(_read_valid_deliveries(spark, data_dir))


def kpi_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hubs by on-time rate, with their mean cost and delay."""
    return kpis.kpi_by_hub(_read_valid_deliveries(spark, data_dir))


def top_couriers(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` couriers by on-time rate."""
    return kpis.top_couriers(_read_valid_deliveries(spark, data_dir), k)


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by promised date."""
    return kpis.kpi_daily(_read_valid_deliveries(spark, data_dir))


def kpi_daily_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by promised date and hub."""
    dim_hub = read_table(spark, data_dir, "dim_hub")
    return kpis.kpi_daily_by_hub(_read_valid_deliveries(spark, data_dir), dim_hub)


def kpi_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by courier, sorted by descending on-time rate."""
    dim_courier = read_table(spark, data_dir, "dim_courier")
    return kpis.kpi_by_courier(_read_valid_deliveries(spark, data_dir), dim_courier)


def kpi_by_hub_per_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hub KPIs over delivery attempts rather than events."""
    return kpis.kpi_by_hub_per_attempt(_read_valid_deliveries(spark, data_dir))


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by month and hub with all subtotals, for dashboard drill-down."""
    return trends.kpi_rollup(_read_valid_deliveries(spark, data_dir))


def kpi_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each hub's on-time rate, using ISO weeks."""
    return trends.kpi_weekly_change(_read_valid_deliveries(spark, data_dir))


def kpi_daily_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by local business day."""
    return trends.kpi_daily_local(_read_valid_deliveries(spark, data_dir))


def kpi_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's rolling seven-day on-time rate."""
    return trends.kpi_rolling_week(_read_valid_deliveries(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lateness by local weekday and hour."""
    return trends.weekday_hour_profile(_read_valid_deliveries(spark, data_dir))


def calendar_edges(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of the date dimension to help spot mistyped dates."""
    return calendar.calendar_head_and_tail(
        calendar.build_date_dimension(_read_valid_deliveries(spark, data_dir)), n
    )


def hub_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hub's delivered, failed and returned attempts."""
    return hubs.hub_outcome_mix(_read_valid_deliveries(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's exact p50, p90, p99 and maximum delay."""
    return hubs.delay_percentiles(_read_valid_deliveries(spark, data_dir))


def hub_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hub's daily peak of concurrent deliveries, for staff planning."""
    return hubs.hub_peak_load(_read_valid_deliveries(spark, data_dir))


def cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per kilometre by hub, currency and distance band."""
    return costs.cost_per_km(_read_valid_deliveries(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries whose cost is an outlier for their hub and currency."""
    return costs.cost_outliers(_read_valid_deliveries(spark, data_dir))


def courier_rank_in_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hub's couriers by on-time rate."""
    return couriers.courier_rank_in_hub(_read_valid_deliveries(spark, data_dir))


def inactive_courier_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find couriers who worked while their record was deactivated."""
    courier_updates = read_table(spark, data_dir, "courier_updates")
    return couriers.inactive_courier_work(
        _read_valid_deliveries(spark, data_dir), courier_updates
    )


def courier_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group couriers into connected components based on delivery handovers."""
    return couriers.courier_handover_groups(_read_valid_deliveries(spark, data_dir))


def delivery_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone timestamps and stage durations for each delivery attempt."""
    return attempts.delivery_lifecycle(_read_valid_deliveries(spark, data_dir))


def order_state_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery event to its order's state as of the event time."""
    return attempts.order_state_at_event(
        _read_valid_deliveries(spark, data_dir), _read_valid_orders(spark, data_dir)
    )


def deliveries_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attempts that continued after their order was cancelled, with their costs."""
    return attempts.deliveries_after_cancel(
        _read_valid_deliveries(spark, data_dir), _read_valid_orders(spark, data_dir)
    )


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order."""
    return orders.order_current_state(_read_valid_orders(spark, data_dir))


def order_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the item arrays in order payloads into typed rows."""
    return orders.order_item_lines(_read_valid_orders(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's outcome and total delivery cost."""
    return orders.order_fulfilment(
        _read_valid_orders(spark, data_dir), _read_valid_deliveries(spark, data_dir)
    )


def store_eta_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's delivery times with its promised ETAs."""
    return orders.store_eta_performance(
        _read_valid_orders(spark, data_dir), _read_valid_deliveries(spark, data_dir)
    )


def reorder_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer reorder rates after on-time and late deliveries."""
    return orders.reorder_after_late(
        _read_valid_orders(spark, data_dir), _read_valid_deliveries(spark, data_dir)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's p50, p90 and p99 delay in a single pass."""
    return estimates.approx_delay_quantiles(_read_valid_deliveries(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per store and month, and estimate distinct counts at every grain."""
    sketches = estimates.customer_sketches(_read_valid_orders(spark, data_dir))
    stored_sketches = store(
        sketches, f"{resolve_output_folder(spark, out_dir)}/customer_sketches"
    )
    return estimates.distinct_customers(stored_sketches)


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which SKUs account for at least 0.5% of order lines."""
    return estimates.frequent_skus(_read_valid_orders(spark, data_dir))


def sampled_hub_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Write a fixed-size audit sample for each hub, and estimate on-time rates from it."""
    staged = staging.stage_deliveries(read_table(spark, data_dir, "raw_deliveries"))
    sample = sampling.sample_per_group(staged, "hub_id", "raw_delivery_id", size, seed)
    stored_sample = store(
        sample, f"{resolve_output_folder(spark, out_dir)}/hub_audit_sample"
    )
    return estimates.sampled_hub_rates(stored_sample)


def recent_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw logs into one audit trail, most recently ingested first."""
    return logs.recent_raw(
        *read_tables(spark, data_dir, "raw_orders", "raw_deliveries")
    )


def recent_arrivals(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently ingested events across both raw logs."""
    return recent_raw(spark, data_dir).limit(n)


def latest_orders(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the ``n`` most recently ingested order events."""
    return logs.latest_orders(read_table(spark, data_dir, "raw_orders"), n)


def latest_deliveries(spark: SparkSession, data_dir: str, *, n: int = 30) -> DataFrame:
    """Return the ``n`` most recently ingested delivery events."""
    return logs.latest_deliveries(read_table(spark, data_dir, "raw_deliveries"), n)


def sample_orders(
    spark: SparkSession, data_dir: str, *, n: int = 5, seed: int = 0
) -> DataFrame:
    """Return the order IDs from a reproducible random sample of ``n`` order events."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    return sampling.sample_rows(raw_orders, "raw_order_id", n, seed).select("order_id")
