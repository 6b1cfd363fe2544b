"""Publish a daily on-time report and restate it for late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.functions.dates import day_of
from dropmart.functions.measures import is_on_time
from dropmart.functions.numbers import percent
from dropmart.sources.folders import materialize
from dropmart.sources.tables import Table

_METRIC_COLUMNS = ("total", "on_time", "rate")


def daily_report_table(spark: SparkSession, root: str) -> Table:
    """Return the report table under ``root``, with one row per promised UTC date."""
    schema = StructType.fromDDL(
        "full_date date, total bigint, on_time bigint, rate decimal(5,2)"
    )
    return Table(spark, f"{root}/daily_on_time", schema, key=["full_date"])


def daily_report(deliveries: DataFrame) -> DataFrame:
    """Aggregate valid delivery events into on-time metrics per promised UTC date."""
    return (
        deliveries.filter("promised_drop_utc IS NOT NULL")
        .groupBy(day_of("promised_drop_utc").alias("full_date"))
        .agg(F.count("*").alias("total"), F.sum(is_on_time()).alias("on_time"))
        .withColumn("rate", percent("on_time", "total"))
    )


def restate(report_table: Table, deliveries: DataFrame) -> DataFrame:
    """Recompute the report from all valid events and upsert the days that changed.

    Totals are recomputed from the promised and actual drop times rather than incremented, so reruns
    are idempotent and invalidated events drop out. The table is overwritten if a published day has
    no events left. Returns before and after metrics for each published day whose total increased.
    """
    published = report_table.read()
    current = materialize(daily_report(deliveries))
    changed = current.subtract(published)
    if not published.join(current, "full_date", "left_anti").isEmpty():
        report_table.replace(current)
    elif not changed.isEmpty():
        report_table.append(changed)

    before = published.withColumnsRenamed(
        {name: f"{name}_before" for name in _METRIC_COLUMNS}
    )
    after = current.withColumnsRenamed(
        {name: f"{name}_after" for name in _METRIC_COLUMNS}
    )
    return (
        before.join(after, "full_date")
        .filter("total_after > total_before")
        .select(
            "full_date",
            *(
                f"{name}_{suffix}"
                for name in _METRIC_COLUMNS
                for suffix in ("before", "after")
            ),
        )
    )
