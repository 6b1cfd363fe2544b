"""Alerts for deliveries not dropped off within a grace period after their promised time.

Deadlines are compared with the *clock*, the maximum event time seen so far. Deliveries whose
deadline has not passed are stored in a small pending table, so each micro-batch evaluates only
updated and pending deliveries and never scans the full history.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropmart.functions.events import first_event_time
from dropmart.functions.times import MINUTE, elapsed, time_literal
from dropmart.session import create_single_row_df
from dropmart.sources.tables import Table
from dropmart.streaming.sinks import append_batch, start_stream

GRACE_PERIOD = timedelta(minutes=30)

_DEADLINE_SCHEMA = (
    "delivery_id string, deadline timestamp_ntz, dropped_at timestamp_ntz"
)


@dataclass(frozen=True)
class OverdueAlerts:
    """The tables that store alerts, pending deliveries and the event-time clock."""

    alerts: Table
    pending: Table
    clock: Table

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "OverdueAlerts":
        """Return an instance backed by the three tables under ``root``."""

        def make_table(name: str, ddl: str, *key: str) -> Table:
            return Table(spark, f"{root}/overdue_{name}", StructType.fromDDL(ddl), key)

        return cls(
            make_table(
                "alerts", f"{_DEADLINE_SCHEMA}, alert_state string", "delivery_id"
            ),
            make_table("pending", _DEADLINE_SCHEMA),
            make_table("clock", "clock timestamp_ntz"),
        )

    def start(self, deliveries: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of valid delivery events."""
        deadlines_df = deliveries.groupBy("delivery_id").agg(
            (F.min("promised_drop_utc") + GRACE_PERIOD).alias("deadline"),
            first_event_time("drop").alias("dropped_at"),
            F.max("event_ts_utc").alias("clock"),
        )
        return start_stream(
            deadlines_df, self.clock, self._advance, mode="update", every=every
        )

    def current(self) -> DataFrame:
        """Return active alerts with minutes overdue at drop time, or at the clock if still open."""
        end_ts = F.coalesce("dropped_at", self.clock.read().scalar())
        return (
            self.alerts.read()
            .filter("alert_state != 'withdrawn'")
            .withColumn("overdue_minutes", elapsed("deadline", end_ts, MINUTE))
        )

    def _advance(self, updates_df: DataFrame, label: str) -> None:
        # Cache the batch: it is used several times, and recomputing it would redo its state updates.
        updates_df.persist()
        try:
            self._write_tables(updates_df, label)
        finally:
            updates_df.unpersist()

    def _write_tables(self, updates_df: DataFrame, label: str) -> None:
        """Write each table after all those that depend on its old contents, so retries are safe."""
        old_clock, new_clock = self._clock_before_and_after(updates_df)
        unchanged_df = self.pending.read().join(updates_df, "delivery_id", "left_anti")
        candidates_df = unchanged_df.unionByName(updates_df.drop("clock"))

        deadline = F.col("deadline")
        no_timely_drop = F.expr("dropped_at IS NULL OR dropped_at > deadline")
        alert_state = (
            F.when(~no_timely_drop, "withdrawn")
            .when(F.col("dropped_at").isNull(), "open")
            .otherwise("dropped_late")
        )
        # A timely drop has an alert to withdraw only if the deadline had passed before this batch.
        needs_upsert = deadline < F.when(no_timely_drop, new_clock).otherwise(old_clock)
        append_batch(
            self.alerts,
            candidates_df.filter(needs_upsert).withColumn("alert_state", alert_state),
            label,
        )
        self.pending.replace(
            candidates_df.filter(no_timely_drop & (deadline >= new_clock)), label
        )
        self.clock.replace(
            create_single_row_df(updates_df.sparkSession, new_clock.alias("clock")),
            label,
        )

    def _clock_before_and_after(self, updates_df: DataFrame) -> list[Column]:
        stored_df = self.clock.read().selectExpr("clock AS before", "clock")
        clocks_df = stored_df.unionByName(
            updates_df.select("clock"), allowMissingColumns=True
        )
        return [
            time_literal(ts)
            for ts in clocks_df.agg(F.max("before"), F.max("clock")).first()
        ]
