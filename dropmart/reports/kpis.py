"""Volume, on-time rate, mean delay and mean cost, computed directly from valid delivery events.

ID matching is case- and accent-insensitive. Events are pre-aggregated by exact ID with a plain hash
aggregation, so ID normalization and dimension joins run only on the much smaller aggregates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.dates import day_of
from dropmart.functions.events import latest_event
from dropmart.functions.ids import normalize_id
from dropmart.functions.measures import event_measures, kpi_columns, sum_totals, totals
from dropmart.operators.calendar import date_bounds
from dropmart.operators.members import (
    COURIER,
    HUB,
    Dimension,
    get_canonical_ids,
    find_new_ids,
    with_canonical_id,
)
from dropmart.sources.folders import materialize


def totals_by(deliveries: DataFrame, **grain: Column) -> DataFrame:
    """Compute additive totals grouped by the ``grain`` columns."""
    group_cols = [column.alias(name) for name, column in grain.items()]
    return (
        deliveries.select(*group_cols, *event_measures()).groupBy(*grain).agg(*totals())
    )


def totals_by_member(deliveries: DataFrame, id_col: str, **grain: Column) -> DataFrame:
    """Compute totals by normalized hub or courier ID (including null) and ``grain``.

    Each ID is reported using its lexicographically smallest variant in ``deliveries``.
    """
    totals_by_exact_id = totals_by(deliveries, **{id_col: F.col(id_col)}, **grain)
    return (
        totals_by_exact_id.withColumn("_match", normalize_id(id_col))
        .withColumn(id_col, F.min(id_col).over(Window.partitionBy("_match")))
        .groupBy("_match", id_col, *grain)
        .agg(*sum_totals())
        .drop("_match")
    )


def kpi_overall(deliveries: DataFrame) -> DataFrame:
    """Return one row of overall KPIs; for empty input, the count is 0 and the rest are null."""
    return totals_by(deliveries).select(kpi_columns())


def kpi_by_hub(deliveries: DataFrame) -> DataFrame:
    """Rank hubs by descending on-time rate. Events with a null hub form their own group."""
    return _rank_by_on_time_rate(deliveries, "hub_id", "total_deliveries")


def top_couriers(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` couriers by on-time rate, then ascending ID, with no minimum volume."""
    return _rank_by_on_time_rate(deliveries, "courier_id", "total_jobs").limit(k)


def kpi_summary(deliveries: DataFrame) -> DataFrame:
    """Union the overall, hub and courier KPIs. Events with a null ID form their own group."""
    totals_by_level = {
        "overall": totals_by(deliveries, member_id=F.lit(None).cast("string"))
    }
    for dimension_name in ("hub", "courier"):
        member_events = deliveries.withColumnRenamed(
            f"{dimension_name}_id", "member_id"
        )
        totals_by_level[dimension_name] = totals_by_member(member_events, "member_id")
    reports = (
        level_totals.select(F.lit(level).alias("report"), "member_id", *kpi_columns())
        for level, level_totals in totals_by_level.items()
    )
    return reduce(DataFrame.unionByName, reports).drop("on_time_deliveries")


def kpi_daily(deliveries: DataFrame) -> DataFrame:
    """Compute KPIs for each promised UTC date within the calendar range."""
    drop_day = day_of(F.coalesce("actual_drop_utc", "promised_drop_utc")).alias(
        "drop_day"
    )
    events = deliveries.select(
        day_of("promised_drop_utc").alias("full_date"), drop_day, *event_measures()
    )
    daily_totals = events.groupBy("full_date").agg(
        F.max("drop_day").alias("drop_day"), *totals()
    )
    # Derive the calendar end date from the daily totals to avoid a second scan of the events.
    global_window = Window.partitionBy(F.lit(0))
    end_date = F.greatest(
        F.min("full_date").over(global_window), F.max("drop_day").over(global_window)
    )
    totals_in_range = daily_totals.withColumn("end_dt", end_date).filter(
        "full_date <= end_dt"
    )
    return totals_in_range.select("full_date", *kpi_columns()).orderBy("full_date")


def kpi_daily_by_hub(deliveries: DataFrame, dim_hub: DataFrame) -> DataFrame:
    """Compute KPIs by promised UTC date and canonical hub ID, within the calendar range."""
    hub_events = deliveries.filter("hub_id IS NOT NULL")
    daily_totals = totals_by_member(
        hub_events, "hub_id", full_date=day_of("promised_drop_utc")
    )
    return (
        with_canonical_id(_filter_to_calendar(daily_totals, deliveries), dim_hub, HUB)
        .select("full_date", "hub_id", *kpi_columns())
        .orderBy("full_date", "hub_id")
    )


def kpi_by_courier(deliveries: DataFrame, dim_courier: DataFrame) -> DataFrame:
    """Compute KPIs by canonical courier ID, sorted by descending on-time rate."""
    courier_totals = totals_by_member(
        deliveries.filter("courier_id IS NOT NULL"), "courier_id"
    )
    return (
        with_canonical_id(courier_totals, dim_courier, COURIER)
        .select("courier_id", *kpi_columns())
        .orderBy(F.desc("on_time_rate_pct"), "courier_id")
    )


def kpi_by_hub_per_attempt(deliveries: DataFrame) -> DataFrame:
    """Compute hub KPIs using only the latest event of each delivery attempt."""
    latest_events = (
        deliveries.groupBy(normalize_id("delivery_id").alias("_match"))
        .agg(
            latest_event("raw_delivery_id", "hub_id", *event_measures()).alias("event")
        )
        .select("event.*")
    )
    totals_by_exact_id = latest_events.groupBy("hub_id").agg(*totals())
    return (
        with_canonical_id(totals_by_exact_id, get_canonical_ids(deliveries, HUB), HUB)
        .groupBy("hub_id")
        .agg(*sum_totals())
        .select("hub_id", *kpi_columns())
    )


def fact_detail(
    deliveries: DataFrame, dim_hub: DataFrame, dim_courier: DataFrame
) -> DataFrame:
    """Return the measures of each event that has a hub and a courier, using canonical IDs."""
    facts = deliveries.filter("hub_id IS NOT NULL AND courier_id IS NOT NULL").select(
        "delivery_id", "hub_id", "courier_id", *event_measures()
    )
    for members, dimension in ((dim_hub, HUB), (dim_courier, COURIER)):
        facts = with_canonical_id(
            facts, _union_member_ids(deliveries, members, dimension), dimension
        )
    return facts


def _union_member_ids(
    deliveries: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    new_ids = find_new_ids(deliveries, members, dimension)
    return materialize(members.select(dimension.id).unionByName(new_ids))


def _rank_by_on_time_rate(
    deliveries: DataFrame, id_col: str, count_alias: str
) -> DataFrame:
    member_kpis = totals_by_member(deliveries, id_col).select(id_col, *kpi_columns())
    return member_kpis.selectExpr(
        id_col,
        f"total_deliveries AS {count_alias}",
        "on_time_rate_pct",
        "avg_delivery_cost AS avg_cost",
        "avg_delay_minutes AS avg_delay",
    ).orderBy(F.desc("on_time_rate_pct"), F.asc_nulls_first(id_col))


def _filter_to_calendar(daily_totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    return daily_totals.filter(
        F.col("full_date") <= date_bounds(deliveries).select("end_dt").scalar()
    )
