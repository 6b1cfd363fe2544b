"""Entry points for data quality checks on the feeds and raw logs in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dropmart.plans.warehouse import open_warehouse
from dropmart.quality import consistency, coverage, payloads, profiles
from dropmart.sources.inputs import read_table, read_tables, read_valid


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that would cause a pending feed message to be rejected."""
    return consistency.find_feed_violations(
        *read_tables(spark, data_dir, "order_feed", "delivery_feed")
    )


def flag_delivery_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark inconsistent delivery events invalid and return each row's validation status.

    Overwrites the raw delivery log of the warehouse in ``out_dir``, so the next load removes
    the fact rows for those events.
    """
    raw_table = open_warehouse(spark, data_dir, out_dir).table("raw_deliveries")
    flagged = consistency.flag_delivery_events(raw_table.read())
    raw_table.replace(flagged)
    return flagged.select("raw_delivery_id", "is_valid", "validation_notes", "changed")


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery attempts with no matching valid order."""
    raw_deliveries, raw_orders = read_tables(
        spark, data_dir, "raw_deliveries", "raw_orders"
    )
    return consistency.orphan_deliveries(raw_deliveries, raw_orders)


def pack_order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order event and its items as a JSON audit payload."""
    return payloads.pack_order_payloads(read_table(spark, data_dir, "raw_orders"))


def pack_delivery_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each delivery event as a JSON audit payload."""
    return payloads.pack_delivery_payloads(
        read_table(spark, data_dir, "raw_deliveries")
    )


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between delivery event columns and their source payloads."""
    return payloads.payload_audit(read_table(spark, data_dir, "raw_deliveries"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: when source systems add, drop or change the type of payload fields."""
    raw_orders, raw_deliveries = read_tables(
        spark, data_dir, "raw_orders", "raw_deliveries"
    )
    return payloads.payload_field_drift(raw_orders, raw_deliveries)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in every column of the delivery log."""
    return profiles.profile_columns(read_table(spark, data_dir, "raw_deliveries"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag per source system."""
    return profiles.ingest_lag(
        *read_tables(spark, data_dir, "raw_orders", "raw_deliveries")
    )


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled hub and courier ID to its canonical spelling."""
    return profiles.id_spelling_variants(read_table(spark, data_dir, "raw_deliveries"))


def unseen_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hubs and couriers that the next load would add to the dimensions."""
    dimensions = read_tables(spark, data_dir, "dim_hub", "dim_courier")
    return coverage.unseen_members(
        read_valid(spark, data_dir, "raw_deliveries"), *dimensions
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the overall total that the daily, hub and courier reports omit, by reason."""
    return coverage.report_coverage(read_valid(spark, data_dir, "raw_deliveries"))
