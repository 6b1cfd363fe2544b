"""Reports over the stored star schema.

The KPI reports aggregate facts by their surrogate keys before joining to the dimensions.
Facts with no matching hub, courier or date are excluded from reports grouped by that dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.measures import kpi_columns, totals


def kpi_daily(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Compute KPIs for each calendar day that has facts."""
    daily_totals = facts.groupBy("date_key").agg(*totals())
    return (
        daily_totals.join(days, "date_key")
        .select("full_date", *kpi_columns())
        .orderBy("full_date")
    )


def kpi_daily_by_hub(facts: DataFrame, days: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute KPIs for each combination of calendar day and hub that has facts."""
    return (
        facts.groupBy("date_key", "hub_key")
        .agg(*totals())
        .join(days, "date_key")
        .join(hubs, "hub_key")
        .select("full_date", "hub_id", *kpi_columns())
        .orderBy("full_date", "hub_id")
    )


def kpi_by_courier(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Compute KPIs for each courier that has facts, sorted by on-time rate descending."""
    return (
        facts.groupBy("courier_key")
        .agg(*totals())
        .join(couriers, "courier_key")
        .select("courier_id", *kpi_columns())
        .orderBy(F.desc("on_time_rate_pct"), "courier_id")
    )


def fact_detail(facts: DataFrame, hubs: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return the measures and business ids of each fact that has both a hub and a courier."""
    return (
        facts.join(hubs, "hub_key")
        .join(couriers, "courier_key")
        .select(
            "delivery_id",
            "hub_id",
            "courier_id",
            "delay_minutes",
            "is_on_time",
            "total_cost",
        )
    )


def with_business_ids(
    facts: DataFrame, hubs: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Add the hub and courier business ids to every fact; unmatched keys yield null ids."""
    fact_columns = [name for name in facts.columns if name != "created_at"]
    return (
        facts.join(hubs, "hub_key", "left")
        .join(couriers, "courier_key", "left")
        .select(*fact_columns, "hub_id", "courier_id")
    )


def facts_by_hub(facts: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute fact table control totals per hub, including a group for facts with no hub."""
    metrics = {
        "fact_rows": F.count("*"),
        "on_time_rows": F.sum("is_on_time"),
        "couriers": F.count_distinct("courier_key"),
        "total_cost": F.sum("total_cost"),
    }
    hub_totals = facts.groupBy("hub_key").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return hub_totals.join(hubs, "hub_key", "left").select("hub_id", *metrics)


def fact_changes_by_day(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two fact table snapshots by promised date, including facts with no date."""
    in_before = F.isnotnull("was_loaded")
    in_after = F.isnotnull("is_on_time")
    before_keys = before_df.selectExpr(
        "fact_id", "date_key AS earlier_key", "true AS was_loaded"
    )
    return (
        after_df.join(before_keys, "fact_id", "full")
        .groupBy(F.coalesce("date_key", "earlier_key").alias("date_key"))
        .agg(
            F.count_if(in_before).alias("facts_before"),
            F.count_if(~in_after).alias("withdrawn"),
            F.count_if(~in_before).alias("admitted"),
            F.count_if(in_after).alias("facts_after"),
            F.count_if(F.col("is_on_time") == 1).alias("on_time_after"),
            F.zeroifnull(F.sum("total_cost")).cast("decimal(25,2)").alias("cost_after"),
        )
    )
