"""Reports on individual delivery attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import (
    first_event_time,
    is_event_type,
    latest_event,
    latest_non_null,
)
from dropmart.functions.measures import has_cost, total_cost
from dropmart.functions.times import SECOND, elapsed
from dropmart.operators.joins import join_summary
from dropmart.operators.sequences import asof_join

_MILESTONES = {
    "assigned_at": "assign",
    "picked_up_at": "pickup",
    "dropped_at": "drop",
    "cost_posted_at": "cost_posted",
}


def delivery_lifecycle(deliveries: DataFrame) -> DataFrame:
    """Return one row per attempt with each milestone's first timestamp and the stage durations."""
    attempts = deliveries.groupBy("delivery_id").agg(
        F.count("*").alias("events"),
        *(
            first_event_time(event_type).alias(name)
            for name, event_type in _MILESTONES.items()
        ),
        latest_non_null("raw_delivery_id", "courier_id"),
        latest_non_null("raw_delivery_id", "status"),
    )
    return attempts.withColumns(
        {
            "wait_seconds": elapsed("assigned_at", "picked_up_at", SECOND),
            "ride_seconds": elapsed("picked_up_at", "dropped_at", SECOND),
        }
    )


def order_state_at_event(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """As-of join each delivery event to its order's latest event, keeping unmatched rows."""
    delivery_events = deliveries.select("raw_delivery_id", "order_id", "event_ts_utc")
    order_states = orders.selectExpr(
        "order_id",
        "event_ts_utc",
        "raw_order_id",
        "event_type AS order_event_type",
        "order_value",
        "payment_method",
        "promised_eta_min",
    )
    joined = asof_join(
        delivery_events, order_states, "order_id", "event_ts_utc", "raw_order_id"
    )
    return joined.drop("event_ts_utc")


def deliveries_after_cancel(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize each attempt's events and latest cost after its order was first cancelled."""
    cancellations = (
        orders.filter(is_event_type("cancel"))
        .groupBy("order_id")
        .agg(F.min("event_ts_utc").alias("cancelled_at"))
    )
    latest_cost_event = latest_event(
        "raw_delivery_id",
        total_cost().alias("total_cost"),
        "currency",
        where=has_cost(),
    )
    return (
        join_summary(deliveries, cancellations, ["order_id"])
        .filter("event_ts_utc > cancelled_at")
        .groupBy("order_id", "delivery_id", "cancelled_at")
        .agg(
            F.count("*").alias("events_after"),
            F.bool_or(F.col("status").eqNullSafe("delivered")).alias("was_delivered"),
            latest_cost_event["total_cost"].alias("total_cost"),
            latest_cost_event["currency"].alias("currency"),
        )
    )
