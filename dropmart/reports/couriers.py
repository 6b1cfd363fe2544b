"""Reports on courier performance, activity and handovers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.events import is_event_type
from dropmart.functions.measures import is_on_time
from dropmart.functions.numbers import percent
from dropmart.operators.components import connected_components
from dropmart.operators.joins import join_summary
from dropmart.operators.sequences import asof_join


def effective_edits(courier_updates: DataFrame) -> DataFrame:
    """Deduplicate updates by courier and ``changed_utc``, keeping the highest ``update_no``."""
    return (
        courier_updates.groupBy("courier_id", "changed_utc")
        .agg(F.max(F.struct("update_no", "courier_name", "is_active")).alias("edit"))
        .select("courier_id", "changed_utc", "edit.*")
    )


def courier_rank_in_hub(deliveries: DataFrame) -> DataFrame:
    """Rank couriers by on-time rate within each hub; ties share a rank.

    Ranks are computed over each hub's distinct rounded rates (at most 10,001) and joined back,
    which avoids sorting all of a large hub's couriers in a single task.
    """
    courier_stats = (
        deliveries.filter(is_event_type("drop"))
        .filter("hub_id IS NOT NULL AND courier_id IS NOT NULL")
        .groupBy("hub_id", "courier_id")
        .agg(F.count("*").alias("drops"), F.sum(is_on_time()).alias("on_time"))
        .withColumn("on_time_rate_pct", percent("on_time", "drops"))
    )
    join_keys = ["hub_id", "on_time_rate_pct"]
    totals_by_rate = courier_stats.groupBy(*join_keys).agg(
        F.count("*").alias("tied"),
        F.sum("drops").alias("drops"),
        F.sum("on_time").alias("on_time"),
    )
    hub_window = Window.partitionBy("hub_id")
    higher_ranked_count = F.sum("tied").over(
        hub_window.orderBy(F.desc("on_time_rate_pct"))
    ) - F.col("tied")
    ranks = totals_by_rate.select(
        *join_keys,
        percent(
            F.sum("on_time").over(hub_window), F.sum("drops").over(hub_window)
        ).alias("hub_rate_pct"),
        (higher_ranked_count + 1).alias("rank_in_hub"),
    )
    return join_summary(courier_stats, ranks, join_keys).drop("on_time")


def inactive_courier_work(
    deliveries: DataFrame, courier_updates: DataFrame
) -> DataFrame:
    """Summarize each courier's events that occurred while they were marked inactive."""
    events = deliveries.filter("courier_id IS NOT NULL").select(
        "courier_id", "event_ts_utc", "delivery_id"
    )
    courier_states = effective_edits(courier_updates).selectExpr(
        "courier_id", "changed_utc AS event_ts_utc", "update_no", "is_active"
    )
    return (
        asof_join(events, courier_states, "courier_id", "event_ts_utc", "update_no")
        .filter("is_active = 0")
        .groupBy("courier_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("event_ts_utc").alias("first_event_ts"),
            F.max("event_ts_utc").alias("last_event_ts"),
        )
    )


def courier_handover_groups(deliveries: DataFrame) -> DataFrame:
    """Assign each courier to a connected component of the graph of shared deliveries.

    Each courier on a delivery is linked only to that delivery's smallest courier ID. This yields
    the same components as linking all pairs, with one edge per courier and delivery.
    """
    courier_events = deliveries.filter("courier_id IS NOT NULL").select(
        "delivery_id", "courier_id"
    )
    delivery_couriers = courier_events.distinct()
    shared_deliveries = (
        delivery_couriers.groupBy("delivery_id")
        .agg(F.min("courier_id").alias("anchor"), F.count("*").alias("carriers"))
        .filter("carriers > 1")
    )
    edges = join_summary(delivery_couriers, shared_deliveries, ["delivery_id"]).select(
        "courier_id", "anchor"
    )
    components = connected_components(edges).toDF("courier_id", "group_id")
    non_root_counts = components.groupBy("group_id").agg(F.count("*").alias("others"))
    courier_groups = (
        courier_events.select("courier_id")
        .distinct()
        .join(components, "courier_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "courier_id"))
    )
    return join_summary(courier_groups, non_root_counts, ["group_id"], "left").select(
        "courier_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )
