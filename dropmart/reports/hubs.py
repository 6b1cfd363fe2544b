"""Hub-level reports on delivery outcomes, delays and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.dates import day_of
from dropmart.functions.events import (
    earliest_event,
    first_event_time,
    is_event_type,
    latest_non_null,
)
from dropmart.functions.measures import delay_minutes, has_drop_times
from dropmart.functions.numbers import percent
from dropmart.functions.times import HOUR, time_slot
from dropmart.operators.quantiles import exact_quantiles

_OUTCOMES = ("delivered", "failed", "returned")


def hub_outcome_mix(deliveries: DataFrame) -> DataFrame:
    """Count delivery attempts by their latest non-null hub and latest non-null status."""
    attempts = deliveries.groupBy("delivery_id").agg(
        latest_non_null("raw_delivery_id", "hub_id"),
        latest_non_null("raw_delivery_id", "status"),
    )
    counts = attempts.groupBy("hub_id").agg(
        F.count("*").alias("attempts"),
        *(
            F.count_if(F.col("status") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        ),
    )
    return counts.withColumns(
        {
            "other_status": F.expr("attempts - delivered - failed - returned"),
            "failure_pct": percent(F.expr("failed + returned"), "attempts"),
        }
    )


def delay_percentiles(deliveries: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum delay in minutes for each hub."""
    delays = deliveries.filter(has_drop_times()).select(
        "hub_id", delay_minutes().alias("delay")
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_delay": 100}
    quantiles = exact_quantiles(delays, ["hub_id"], "delay", percentiles)
    return quantiles.withColumnRenamed("value_count", "events")


def hub_peak_load(deliveries: DataFrame) -> DataFrame:
    """Compute peak concurrent deliveries per hub and day, measured whenever a delivery opens.

    A delivery is open from its first assignment (inclusive) to its first drop (exclusive). The open
    count is a running sum of +1 and -1 deltas. It is computed within each hub and hour in parallel,
    then accumulated across hours, so no single task processes all of a busy hub's deltas.
    """
    deltas = _open_delivery_deltas(deliveries).withColumn(
        "hour", time_slot("time", HOUR)
    )
    hourly_running_sum = F.sum("change").over(
        Window.partitionBy("hub_id", "hour").orderBy("time")
    )
    # The minimum (-level, time) gives the highest open count, with ties broken by earliest time.
    peak_candidate = F.expr("if(opened > 0, struct(-level AS depth, time), NULL)")
    hourly_stats = (
        deltas.withColumn("level", hourly_running_sum)
        .groupBy("hub_id", "hour")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.min(peak_candidate).alias("peak"),
        )
    )
    open_at_hour_start = F.sum("change").over(
        Window.partitionBy("hub_id").orderBy("hour")
    ) - F.col("change")
    return (
        hourly_stats.withColumn("depth", F.col("peak.depth") - open_at_hour_start)
        .filter("opened > 0")
        .groupBy("hub_id", day_of("peak.time").alias("full_date"))
        .agg(
            F.sum("opened").alias("opened"),
            F.min(F.struct("depth", "peak.time")).alias("peak"),
        )
        .selectExpr(
            "hub_id",
            "full_date",
            "opened",
            "-peak.depth AS peak_open",
            "peak.time AS peak_at",
        )
    )


def _open_delivery_deltas(deliveries: DataFrame) -> DataFrame:
    """Count opened deliveries and the net change in open deliveries per hub and timestamp."""
    first_assignment = earliest_event(
        "raw_delivery_id", "hub_id", where=is_event_type("assign")
    )
    intervals = (
        deliveries.filter("event_type IN ('assign', 'drop')")
        .groupBy("delivery_id")
        .agg(
            first_assignment.alias("assigned"),
            first_event_time("drop").alias("dropped_at"),
        )
        .filter("assigned.hub_id IS NOT NULL AND assigned.event_ts_utc < dropped_at")
    )
    deltas = intervals.selectExpr(
        "assigned.hub_id",
        "stack(2, assigned.event_ts_utc, 1, dropped_at, -1) AS (time, step)",
    )
    return deltas.groupBy("hub_id", "time").agg(
        F.count_if(F.col("step") > 0).alias("opened"), F.sum("step").alias("change")
    )
