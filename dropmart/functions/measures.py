"""Delay, on-time and cost measures, at event and aggregate level.

Aggregation has two steps. *Totals* are additive counts and sums, which can be rolled up across
spelling variants, days, loads and micro-batches. *KPIs* are rates and averages derived from them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import to_flag
from dropmart.functions.numbers import percent, safe_divide
from dropmart.functions.times import MINUTE, elapsed
from dropmart.schemas import COST_COLUMNS, TOTAL_COST

TOTALS = (
    "total_deliveries",
    "on_time_deliveries",
    "known_delays",
    "delay_sum",
    "cost_sum",
)


def has_drop_times() -> Column:
    """Check whether an event has both a promised and an actual drop time."""
    return F.expr("promised_drop_utc IS NOT NULL AND actual_drop_utc IS NOT NULL")


def has_cost() -> Column:
    """Check whether any of the three cost columns is non-null."""
    return F.coalesce(*COST_COLUMNS).isNotNull()


def delay_minutes() -> Column:
    """Return actual minus promised drop time in minutes, truncated; null if either is null."""
    return elapsed("promised_drop_utc", "actual_drop_utc", MINUTE)


def is_on_time() -> Column:
    """Return 1 if the drop was no later than promised; 0 if it was late or either time is null.

    Timestamps are compared at full precision: a drop 30 seconds late has delay 0 but is late.
    """
    return to_flag(F.expr("actual_drop_utc <= promised_drop_utc"))


def is_late() -> Column:
    """Return 1 if the drop was later than promised; 0 if it was on time or either time is null."""
    return to_flag(F.expr("actual_drop_utc > promised_drop_utc"))


def total_cost() -> Column:
    """Sum the three cost columns, treating nulls as 0."""
    base, fuel, other = (
        F.coalesce(cost_col, F.expr("0.00")) for cost_col in COST_COLUMNS
    )
    return (base + fuel + other).cast(TOTAL_COST)


def event_measures() -> list[Column]:
    """Return ``delay_minutes``, ``is_on_time`` and ``total_cost`` for a delivery event."""
    return [
        delay_minutes().alias("delay_minutes"),
        is_on_time().alias("is_on_time"),
        total_cost().alias("total_cost"),
    ]


def totals() -> list[Column]:
    """Aggregate event-level measures into the columns named in ``TOTALS``."""
    return [
        F.count("*").alias("total_deliveries"),
        F.sum("is_on_time").alias("on_time_deliveries"),
        F.count("delay_minutes").alias("known_delays"),
        F.sum("delay_minutes").alias("delay_sum"),
        F.sum("total_cost").alias("cost_sum"),
    ]


def sum_totals() -> list[Column]:
    """Roll up totals to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS]


def on_time_rate() -> Column:
    """Compute the on-time percentage from aggregated totals."""
    return percent("on_time_deliveries", "total_deliveries")


def kpi_columns() -> list[Column]:
    """Return the five reporting KPIs derived from aggregated totals.

    On-time rate and average cost cover all events; average delay excludes null delays.
    """
    return [
        F.col("total_deliveries"),
        F.col("on_time_deliveries"),
        on_time_rate().alias("on_time_rate_pct"),
        safe_divide("delay_sum", "known_delays").alias("avg_delay_minutes"),
        safe_divide("cost_sum", "total_deliveries").alias("avg_delivery_cost"),
    ]
