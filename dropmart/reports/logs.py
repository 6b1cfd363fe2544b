"""Queries for inspecting the raw logs, including invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_raw_logs(
    raw_orders: DataFrame, raw_deliveries: DataFrame, *columns: str
) -> DataFrame:
    """Union both raw logs, returning ``table_name``, ``raw_id`` and the given shared columns."""
    orders = raw_orders.selectExpr(
        "'orders' AS table_name", "raw_order_id AS raw_id", *columns
    )
    deliveries = raw_deliveries.selectExpr(
        "'deliveries' AS table_name", "raw_delivery_id AS raw_id", *columns
    )
    return orders.unionByName(deliveries)


def recent_raw(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Union both raw logs into one audit trail, most recently ingested first.

    The unique tie-breaker also prevents sort skew when a bulk upload's rows share one ingest time.
    """
    audit_trail = union_raw_logs(
        raw_orders,
        raw_deliveries,
        "order_id",
        "event_type",
        "event_ts_utc",
        "ingest_ts_ist",
    )
    return audit_trail.orderBy(F.desc("ingest_ts_ist"), "table_name", "raw_id")


def latest_orders(raw_orders: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently ingested order events, based on ``raw_order_id``."""
    events = raw_orders.select(
        "raw_order_id", "order_id", "event_type", "event_ts_utc", "ingest_ts_ist"
    )
    return events.orderBy(F.desc("raw_order_id")).limit(n)


def latest_deliveries(raw_deliveries: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently ingested delivery events, based on ``raw_delivery_id``."""
    events = raw_deliveries.select(
        "raw_delivery_id",
        "order_id",
        "delivery_id",
        "status",
        "base_cost",
        "fuel_surcharge",
        "other_cost",
        "event_ts_utc",
        "ingest_ts_ist",
    )
    return events.orderBy(F.desc("raw_delivery_id")).limit(n)
