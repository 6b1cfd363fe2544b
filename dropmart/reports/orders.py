"""Reports on order state and fulfilment.

Both logs are aggregated to one row per order before they are joined, so orders with many events
do not skew the join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.dates import month_of
from dropmart.functions.events import earliest_event, is_event_type, latest_event
from dropmart.functions.measures import has_cost, has_drop_times, total_cost
from dropmart.functions.numbers import percent, safe_divide
from dropmart.functions.payloads import (
    number_or_null,
    string_or_null,
    int_or_null,
    get_json_field,
    order_items,
)
from dropmart.functions.times import MINUTE, elapsed
from dropmart.operators.sequences import split_hot_keys, with_nearest_non_null
from dropmart.schemas import MONEY, ORDER_ATTRIBUTES
from dropmart.sources.folders import materialize

_VERY_LATE_AFTER = timedelta(minutes=15)
_REORDER_WITHIN = timedelta(days=30)


def placed_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return ``placed_at`` and ``columns`` from each order's first ``create`` event, if any."""
    return (
        orders.filter(is_event_type("create"))
        .groupBy("order_id")
        .agg(earliest_event("raw_order_id", *columns).alias("first"))
        .selectExpr(
            "order_id",
            "first.event_ts_utc AS placed_at",
            *(f"first.{name}" for name in columns),
        )
    )


def order_current_state(orders: DataFrame) -> DataFrame:
    """Return each order's latest state and whether it was ever cancelled."""
    order_states = orders.groupBy("order_id").agg(
        latest_event("raw_order_id", "event_type", *ORDER_ATTRIBUTES).alias("latest"),
        F.count("*").alias("events"),
        F.bool_or(is_event_type("cancel")).alias("is_cancelled"),
    )
    return order_states.selectExpr(
        "order_id",
        "latest.event_ts_utc AS latest_event_ts",
        "latest.event_type AS last_event_type",
        *(f"latest.{name}" for name in ORDER_ATTRIBUTES),
        "events",
        "is_cancelled",
    )


def order_item_lines(orders: DataFrame) -> DataFrame:
    """Explode each order event's payload items into typed rows; type mismatches become null."""
    items = orders.select(
        "raw_order_id",
        "order_id",
        F.posexplode(order_items("payload_json")).alias("pos", "item"),
    )
    return items.select(
        "raw_order_id",
        (F.col("pos") + 1).alias("line_no"),
        "order_id",
        string_or_null(get_json_field("item", "sku")).alias("sku"),
        int_or_null(get_json_field("item", "qty")).alias("qty"),
        number_or_null(get_json_field("item", "price")).try_cast(MONEY).alias("price"),
    )


def order_fulfilment(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each order's attempt count, outcome and the sum of its attempts' latest costs."""
    is_delivered = F.col("status").eqNullSafe("delivered")
    latest_cost_event = latest_event(
        "raw_delivery_id", total_cost().alias("cost"), where=has_cost()
    )
    attempts = deliveries.groupBy("order_id", "delivery_id").agg(
        F.bool_or(is_delivered).alias("delivered"),
        F.min(F.when(is_delivered, F.col("actual_drop_utc"))).alias("delivered_at"),
        latest_cost_event["cost"].alias("cost"),
    )
    delivery_summary = attempts.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or("delivered").alias("delivered"),
        F.min("delivered_at").alias("delivered_at"),
        F.sum("cost").alias("cost"),
    )
    order_summary = orders.groupBy("order_id").agg(
        F.bool_or(is_event_type("cancel")).alias("cancelled")
    )
    outcome = (
        F.when(F.col("delivered"), "delivered")
        .when(F.col("cancelled"), "cancelled")
        .when(F.col("attempts").isNull(), "undispatched")
        .otherwise("undelivered")
    )
    return order_summary.join(delivery_summary, "order_id", "left").select(
        "order_id",
        F.zeroifnull("attempts").alias("attempts"),
        "delivered_at",
        outcome.alias("outcome"),
        F.zeroifnull("cost").alias("delivery_cost"),
    )


def store_eta_performance(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each store's orders delivered within the ETA promised when they were placed."""
    delivery_times = (
        deliveries.filter("status = 'delivered'")
        .groupBy("order_id")
        .agg(F.min("actual_drop_utc").alias("delivered_at"))
    )
    within_eta = (
        F.expr("delivered_at - placed_at") <= F.col("promised_eta_min") * MINUTE
    )
    delivery_minutes = elapsed("placed_at", "delivered_at", MINUTE)
    return (
        placed_orders(orders, "store_id", "promised_eta_min")
        .join(delivery_times, "order_id", "left")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count("delivered_at").alias("delivered_orders"),
            F.count_if(within_eta).alias("within_eta"),
            safe_divide(F.sum(delivery_minutes), F.count("delivered_at")).alias(
                "avg_minutes"
            ),
        )
    )


def reorder_after_late(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the rate of reorders within 30 days of delivery, by month and lateness category."""
    customer_orders = placed_orders(orders, "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    orders_with_drops = materialize(
        customer_orders.join(_get_first_drops(deliveries), "order_id", "left")
    )
    drops = _with_next_order_time(orders_with_drops)
    return (
        drops.groupBy(month_of("time").alias("month_start"), "lateness")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(F.expr("next_placed_at - time") <= _REORDER_WITHIN).alias(
                "reordered"
            ),
        )
        .withColumn("reorder_pct", percent("reordered", "total_orders"))
    )


def _get_first_drops(deliveries: DataFrame) -> DataFrame:
    first_drop = F.min(
        F.struct("actual_drop_utc", "raw_delivery_id", "promised_drop_utc")
    )
    delay = first_drop["actual_drop_utc"] - first_drop["promised_drop_utc"]
    lateness = (
        F.when(delay <= timedelta(0), "on_time")
        .when(delay <= _VERY_LATE_AFTER, "late")
        .otherwise("very_late")
    )
    return (
        deliveries.filter(has_drop_times())
        .filter("status = 'delivered'")
        .groupBy("order_id")
        .agg(
            first_drop["actual_drop_utc"].alias("dropped_at"),
            lateness.alias("lateness"),
        )
    )


def _with_next_order_time(orders_with_drops: DataFrame) -> DataFrame:
    """Return each drop's ``time`` and when the same customer next placed a different order.

    Order placements and drops form one timeline per customer. Clock skew can put a placement after
    its own drop, so if the next placement is for the same order, the following one is used instead.
    """
    partition_key = "customer_id"
    sort_cols = ["time", "is_drop", "order_id"]
    events = orders_with_drops.selectExpr(
        partition_key,
        "order_id",
        "lateness",
        "stack(2, placed_at, false, dropped_at, true) AS (time, is_drop)",
    )
    timeline = split_hot_keys(
        events.filter("time IS NOT NULL"), partition_key, sort_cols
    )
    for output_col, struct_expr in (
        ("next", "struct(order_id, time)"),
        ("after_next", "struct(next.time)"),
    ):
        placement = F.expr(f"if(is_drop, NULL, {struct_expr})")
        timeline = with_nearest_non_null(
            timeline, partition_key, sort_cols, output_col, placement, ahead=True
        )
    return timeline.filter("is_drop").selectExpr(
        "time",
        "lateness",
        "if(next.order_id = order_id, after_next.time, next.time) AS next_placed_at",
    )
