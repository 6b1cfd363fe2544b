"""Tables maintained by streaming aggregations over valid delivery events.

All aggregates are counts, sums, minima and maxima, so results do not depend on arrival order or
micro-batch boundaries. Each supports partial (map-side) aggregation, so a skewed hub or delivery
key adds only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropmart.functions.columns import to_flag
from dropmart.functions.dates import day_of
from dropmart.functions.events import is_event_type, latest_event
from dropmart.functions.ids import normalize_id
from dropmart.functions.measures import (
    delay_minutes,
    event_measures,
    is_late,
    kpi_columns,
    totals,
)
from dropmart.functions.times import time_slot
from dropmart.sources.tables import Table
from dropmart.streaming.sinks import start_stream

# An inactivity gap of at least this length ends a courier's shift.
SHIFT_GAP = timedelta(minutes=120)


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the streaming aggregation whose updated rows are upserted into it."""

    name: str
    key: Sequence[str]
    columns: str
    aggregate: Callable[[DataFrame], DataFrame]

    def under(self, spark: SparkSession, root: str) -> Table:
        """Return the table stored under ``root``."""
        return Table(
            spark, f"{root}/{self.name}", StructType.fromDDL(self.columns), self.key
        )

    def start(
        self, deliveries: DataFrame, root: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table under ``root`` from valid delivery events."""
        table = self.under(deliveries.sparkSession, root)
        return start_stream(
            self.aggregate(deliveries), table, mode="update", every=every
        )


def _delivery_states(deliveries: DataFrame) -> DataFrame:
    tracked_columns = ("order_id", "courier_id", "hub_id", "status")
    states_df = deliveries.groupBy("delivery_id").agg(
        latest_event("raw_delivery_id", "event_type", *tracked_columns).alias("latest"),
        F.count("*").alias("events"),
    )
    return states_df.selectExpr(
        "delivery_id",
        "latest.event_ts_utc AS last_event_ts",
        "latest.event_type AS last_event_type",
        *(f"latest.{name}" for name in tracked_columns),
        "events",
    )


def _daily_hub_kpis(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter("hub_id IS NOT NULL AND promised_drop_utc IS NOT NULL")
        .select(
            day_of("promised_drop_utc").alias("full_date"), "hub_id", *event_measures()
        )
        .groupBy("full_date", normalize_id("hub_id").alias("hub_match"))
        .agg(F.min("hub_id").alias("hub_id"), *totals())
        .select("full_date", "hub_match", "hub_id", *kpi_columns())
    )


def _hub_windows(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter(is_event_type("drop"))
        .groupBy("hub_id", F.window("event_ts_utc", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("drops"),
            F.sum(is_late()).alias("late_drops"),
            F.max(delay_minutes()).alias("max_delay_minutes"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def _courier_activity(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter("courier_id IS NOT NULL AND event_type != 'cost_posted'")
        .groupBy("courier_id", time_slot("event_ts_utc", SHIFT_GAP).alias("slot"))
        .agg(
            F.min("event_ts_utc").alias("first_ts"),
            F.max("event_ts_utc").alias("last_ts"),
            F.count("*").alias("events"),
            F.count_if(is_event_type("drop")).alias("drops"),
        )
    )


DELIVERY_STATE = LiveTable(
    "delivery_state",
    ["delivery_id"],
    """delivery_id string, last_event_ts timestamp_ntz, last_event_type string, order_id string,
    courier_id string, hub_id string, status string, events bigint""",
    _delivery_states,
)

DAILY_HUB_KPIS = LiveTable(
    "daily_hub_kpis",
    ["full_date", "hub_match"],
    """full_date date, hub_match string, hub_id string, total_deliveries bigint,
    on_time_deliveries bigint, on_time_rate_pct decimal(5,2), avg_delay_minutes decimal(15,2),
    avg_delivery_cost decimal(15,2)""",
    _daily_hub_kpis,
)

HUB_WINDOWS = LiveTable(
    "hub_windows",
    ["hub_id", "window_start"],
    """hub_id string, window_start timestamp_ntz, drops bigint, late_drops bigint,
    max_delay_minutes bigint""",
    _hub_windows,
)

COURIER_ACTIVITY = LiveTable(
    "courier_activity",
    ["courier_id", "slot"],
    """courier_id string, slot bigint, first_ts timestamp_ntz, last_ts timestamp_ntz,
    events bigint, drops bigint""",
    _courier_activity,
)


def sessionize_shifts(activity_df: DataFrame) -> DataFrame:
    """Sessionize ``COURIER_ACTIVITY`` rows into courier shifts, including open shifts.

    A slot is as long as the session gap, so a shift boundary never falls between a slot's events
    and each shift consists of whole slots. A late event updates only its own slot, which can merge
    the adjacent shifts. Spark's session windows do not support update mode and would send all of a
    courier's events to one task; here that task gets at most twelve rows per day.
    """
    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    gap = F.col("first_ts") - F.lag("last_ts").over(courier_window)
    return (
        activity_df.withColumn("starts_shift", to_flag(gap >= SHIFT_GAP))
        .withColumn("shift_no", F.sum("starts_shift").over(courier_window))
        .groupBy("courier_id", "shift_no")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("events").alias("events"),
            F.sum("drops").alias("drops"),
        )
        .drop("shift_no")
    )
