"""Checks for schema violations, inconsistent values and orphaned records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions.columns import to_flag
from dropmart.functions.measures import has_cost
from dropmart.functions.times import to_local
from dropmart.operators.joins import join_summary
from dropmart.operators.staging import valid_only
from dropmart.operators.validation import find_violations
from dropmart.plans.landing import DELIVERIES, ORDERS, Feed
from dropmart.schemas import COST_COLUMNS


def find_feed_violations(order_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Apply the ingestion validation rules to both feeds and return the distinct violations."""

    def validate_feed(name: str, feed: Feed, messages: DataFrame) -> DataFrame:
        violations = find_violations(messages, feed.fields_sent(messages), "message_no")
        return violations.select(F.lit(name).alias("feed"), "*")

    order_violations = validate_feed("orders", ORDERS, order_feed)
    return order_violations.unionByName(
        validate_feed("deliveries", DELIVERIES, delivery_feed)
    ).distinct()


def flag_delivery_events(raw_deliveries: DataFrame) -> DataFrame:
    """Mark inconsistent events invalid and add a ``changed`` column that identifies them.

    Failed checks are recorded in ``validation_notes``. Rows that were not valid keep their flag
    and notes, so the operation is idempotent.
    """
    checks = _invalid_value_checks() | {
        "no_currency": has_cost() & F.col("currency").isNull(),
        "future_event": to_local("event_ts_utc") > F.col("ingest_ts_ist"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(check, name) for name, check in checks.items())
    )
    return (
        raw_deliveries.withColumn("failed", failed_checks)
        .withColumn("changed", F.expr("is_valid = 1 AND failed != ''"))
        .withColumn("is_valid", F.expr("if(changed, 0, is_valid)"))
        .withColumn("validation_notes", F.expr("if(changed, failed, validation_notes)"))
        .drop("failed")
    )


def reassess_validity(raw_deliveries: DataFrame) -> DataFrame:
    """Overwrite ``is_valid`` on every row: 0 if any value check fails, otherwise 1."""
    has_invalid_value = reduce(operator.or_, _invalid_value_checks().values())
    return raw_deliveries.withColumn("is_valid", 1 - to_flag(has_invalid_value))


def orphan_deliveries(raw_deliveries: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Return valid delivery attempts whose order is missing or has only invalid events."""
    attempts = (
        valid_only(raw_deliveries)
        .groupBy("order_id", "delivery_id")
        .agg(
            F.count("*").alias("events"), F.min("event_ts_utc").alias("first_event_ts")
        )
    )
    order_validity = raw_orders.groupBy("order_id").agg(
        F.expr("bool_or(is_valid = 1)").alias("valid")
    )
    return (
        join_summary(attempts, order_validity, ["order_id"], "left")
        .filter("valid IS NOT TRUE")
        .selectExpr(
            "order_id",
            "delivery_id",
            "if(valid IS NULL, 'unknown_order', 'invalid_order') AS reason",
            "events",
            "first_event_ts",
        )
    )


def _invalid_value_checks() -> dict[str, Column]:
    return {
        "negative_amount": F.least("distance_km", *COST_COLUMNS) < 0,
        "no_drop_time": F.expr("status = 'delivered' AND actual_drop_utc IS NULL"),
    }
