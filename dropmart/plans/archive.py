"""An archive of the raw delivery log, partitioned by event day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart import schemas
from dropmart.functions.dates import day_of
from dropmart.sources.tables import Table


def archive_table(spark: SparkSession, root: str) -> Table:
    """Return the archive table under ``root``."""
    schema = schemas.extend_schema(schemas.RAW_DELIVERIES, event_day=schemas.DATE)
    return Table(
        spark, f"{root}/raw_deliveries_by_day", schema, partition_by=["event_day"]
    )


def write_archive(archive: Table, raw_deliveries: DataFrame) -> DataFrame:
    """Overwrite the archive with the full log and return the stored rows.

    Rebalancing writes one file for a small partition and splits a large one across multiple tasks.
    """
    by_day = raw_deliveries.withColumn("event_day", day_of("event_ts_utc"))
    return archive.replace(by_day.hint("rebalance", "event_day"))


def read_days(archive: Table, start_date: date, end_date: date) -> DataFrame:
    """Read the events in an inclusive date range. Partition pruning skips other days' files."""
    return archive.read().filter(F.col("event_day").between(start_date, end_date))


def summarize_archived_days(archived: DataFrame) -> DataFrame:
    """Return each day's row count, raw id range, latest ingest time and total payload length."""
    return archived.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        F.min("raw_delivery_id").alias("min_raw_id"),
        F.max("raw_delivery_id").alias("max_raw_id"),
        F.max("ingest_ts_ist").alias("last_ingest_ts"),
        F.sum(F.length("payload_json")).alias("payload_chars"),
    )
