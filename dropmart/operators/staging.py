"""Transformations from the raw logs to the warehouse's staging layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import latest_event
from dropmart.functions.ids import normalize_id
from dropmart.functions.measures import event_measures
from dropmart.schemas import ORDER_ATTRIBUTES, STG_DELIVERIES


def valid_only(raw: DataFrame) -> DataFrame:
    """Filter a raw log to rows where ``is_valid`` is exactly 1."""
    return raw.filter("is_valid = 1")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order with the attributes of its latest valid event.

    Order id matching is case- and accent-insensitive, and the smallest spelling is kept. Cancelled
    orders are included; orders without a valid event are not.
    """
    orders = (
        valid_only(raw_orders)
        .groupBy(normalize_id("order_id").alias("_match"))
        .agg(
            F.min("order_id").alias("order_id"),
            latest_event("raw_order_id", *ORDER_ATTRIBUTES).alias("latest"),
        )
    )
    return orders.selectExpr(
        "order_id",
        "latest.event_ts_utc AS latest_event_ts",
        *(f"latest.{name}" for name in ORDER_ATTRIBUTES),
    )


def stage_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Select the business columns of every valid delivery event, plus its raw id for lineage."""
    return valid_only(raw_deliveries).selectExpr(*STG_DELIVERIES.names)


def delivery_metrics(deliveries: DataFrame) -> DataFrame:
    """Return each staged delivery event with its delay, on-time flag and total cost."""
    return deliveries.select(
        "delivery_id",
        "order_id",
        "courier_id",
        "hub_id",
        "status",
        "promised_drop_utc",
        "actual_drop_utc",
        *event_measures(),
        "currency",
    )
