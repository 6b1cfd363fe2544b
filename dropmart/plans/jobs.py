"""Entry points that ingest feed messages and build or publish the warehouse.

Each job operates on the warehouse in ``out_dir``. Its raw logs combine the seed data in the input
directory ``data_dir`` with any messages ingested since. If ``out_dir`` is omitted, tables are
written to a temporary directory that exists until the Spark application ends.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions.times import time_literal, utc_now
from dropmart.operators import staging
from dropmart.operators.keys import max_key_subquery
from dropmart.operators.members import COURIER, HUB, Dimension
from dropmart.plans import (
    archive,
    couriers,
    database_sync,
    landing,
    member_merging,
    refresh,
    restatement,
    star,
    stored,
    views,
)
from dropmart.plans.warehouse import Warehouse, open_warehouse
from dropmart.quality.consistency import reassess_validity
from dropmart.reports import logs
from dropmart.reports.star import fact_changes_by_day, facts_by_hub, with_business_ids
from dropmart.session import run_concurrently
from dropmart.sources.database import Database
from dropmart.sources.inputs import read_table, read_tables


def ingest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the order feed into the raw log, quarantine invalid messages and return new rows."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return landing.land(
        warehouse, landing.ORDERS, read_table(spark, data_dir, "order_feed")
    )


def ingest_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivery feed, deduplicating against the full history, and return new rows."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return landing.land(
        warehouse, landing.DELIVERIES, read_table(spark, data_dir, "delivery_feed")
    )


def land_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds and count landed, duplicate and rejected messages per source system."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    _land_both_feeds(warehouse, data_dir)
    order_outcomes = landing.landing_outcomes(warehouse, landing.ORDERS)
    return order_outcomes.unionByName(
        landing.landing_outcomes(warehouse, landing.DELIVERIES)
    )


def stage_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage one row per order with the attributes of its latest valid event."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    return warehouse.table("stg_orders").replace(
        staging.stage_orders(warehouse.read("raw_orders"))
    )


def stage_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the valid delivery events and return their twelve business columns."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    staged = staging.stage_deliveries(warehouse.read("raw_deliveries"))
    return warehouse.table("stg_deliveries").replace(staged).drop("raw_delivery_id")


def stage_if_absent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 1, 15),
) -> DataFrame:
    """Demonstrate that a staging snapshot is created once and only overwritten explicitly.

    Makes three write requests: create the snapshot from events ingested before ``cutoff``, try to
    create it from all events (a no-op), then overwrite it with all events. Returns one row per
    request summarizing the resulting table.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    table = warehouse.table("stg_deliveries")
    raw = warehouse.read("raw_deliveries")
    before_cutoff = raw.filter(F.col("ingest_ts_ist") < time_literal(cutoff))
    snapshots = [
        table.create_if_absent(staging.stage_deliveries(before_cutoff)),
        table.create_if_absent(staging.stage_deliveries(raw)),
        table.replace(staging.stage_deliveries(raw)),
    ]
    summaries = [
        snapshot.select(
            F.lit(request_no).alias("request_no"),
            F.count("*").alias("row_count"),
            F.sum("base_cost").cast("decimal(25,2)").alias("base_cost_sum"),
        )
        for request_no, snapshot in enumerate(snapshots, start=1)
    ]
    return reduce(DataFrame.unionByName, summaries)


def load_dim_hub(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new hubs into the hub dimension and return all its members."""
    return _load_dimension(open_warehouse(spark, data_dir, out_dir), HUB)


def load_dim_courier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new couriers into the courier dimension and return all its members."""
    return _load_dimension(open_warehouse(spark, data_dir, out_dir), COURIER)


def load_dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover the valid delivery events and return it."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    star.extend_date_dimension(
        warehouse, staging.valid_only(warehouse.read("raw_deliveries"))
    )
    return warehouse.read("dim_date")


def load_fact_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the dimension and fact tables and return the facts with their hub and courier IDs."""
    warehouse = open_warehouse(spark, data_dir, out_dir).without_new_staging()
    refresh.rebuild_star(warehouse)
    return with_business_ids(
        *map(warehouse.read, ("fact_delivery", HUB.table, COURIER.table))
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table and return the staging and fact row counts, which must match."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    refresh.rebuild_star(warehouse)
    return warehouse.reconcile_counts()


def build_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build staging and the star schema from the raw logs, publish views and return row counts."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    refresh.rebuild_warehouse(warehouse)
    views.publish_views(views.build_star_views(warehouse))
    return warehouse.table_counts()


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure before the fact load, resume, rerun and return fact totals by hub."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    star.load_dimensions(warehouse, refresh.open_rebuild(warehouse))
    refresh.rebuild_star(warehouse)
    refresh.rebuild_star(warehouse)
    return facts_by_hub(warehouse.read("fact_delivery"), warehouse.read(HUB.table))


def incremental_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 1, 15),
) -> DataFrame:
    """Load events ingested before ``cutoff``, then the rest, and return counts per increment."""
    warehouse = open_warehouse(spark, data_dir, out_dir).without_new_staging()
    run_counts = [
        refresh.counted_increment(warehouse, until).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, until in enumerate((cutoff, None), start=1)
    ]
    return reduce(DataFrame.unionByName, run_counts)


def land_and_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds and incrementally load the star schema. Intended for scheduled runs."""
    warehouse = open_warehouse(spark, data_dir, out_dir).without_new_staging()
    _land_both_feeds(warehouse, data_dir)
    return refresh.counted_increment(warehouse)


def feeds_to_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds, rebuild the warehouse and export the daily report as CSV."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    _land_both_feeds(warehouse, data_dir)
    refresh.rebuild_warehouse(warehouse)
    views.publish_views(views.build_star_views(warehouse))
    return views.export_views(spark, ["vw_kpi_daily"], f"{warehouse.root}/exports")[
        "vw_kpi_daily"
    ]


def report_stored_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a warehouse, add the delivery feed to it, and report its KPIs from the stored tables."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    refresh.load_increment(warehouse)
    landing.land(
        warehouse, landing.DELIVERIES, read_table(spark, data_dir, "delivery_feed")
    )
    refresh.load_increment(warehouse)
    return stored.report_warehouse(spark, warehouse.root, report="kpi_summary")


def export_stored_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and load both feeds, then export the warehouse views and return their row counts."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    _land_both_feeds(warehouse, data_dir)
    refresh.load_increment(warehouse)
    return stored.export_warehouse(spark, warehouse.root, f"{warehouse.root}/exports")


def apply_validity_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revalidate all delivery events in a loaded warehouse and count facts removed and added."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    refresh.load_increment(warehouse)
    facts_before = warehouse.read("fact_delivery")
    raw_table = warehouse.table("raw_deliveries")
    raw_table.replace(reassess_validity(raw_table.read()))
    refresh.load_increment(warehouse)
    return fact_changes_by_day(facts_before, warehouse.read("fact_delivery"))


def merge_duplicate_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge hubs and couriers whose IDs differ by surrounding spaces and return the outcomes."""
    warehouse = open_warehouse(spark, data_dir, out_dir).without_new_staging()
    refresh.load_increment(warehouse)
    return member_merging.merge_duplicates(warehouse)


def sync_database_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync raw events with the SQL database, write the star schema back and compare both sides.

    The database and its credentials are read from the environment. If none is configured and Spark
    runs in local mode, the job falls back to an embedded database in the output directory.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    database = Database.from_environment(spark) or Database.embedded(
        spark, warehouse.root
    )
    database_sync.sync_database(warehouse, database)
    return database_sync.compare_tables(warehouse, database)


def upsert_couriers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert courier updates into the courier dimension and return the outcome for each member."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    updates = read_table(spark, data_dir, "courier_updates")
    return couriers.merge_courier_edits(warehouse, updates, utc_now()).drop(
        "created_at"
    )


def courier_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each courier record with its validity period (SCD Type 2)."""
    table = open_warehouse(spark, data_dir, out_dir).table("courier_history")
    return table.replace(
        couriers.build_courier_history(read_table(spark, data_dir, "courier_updates"))
    )


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five named views for ad-hoc SQL and count the events that each one covers."""
    orders, deliveries, *dimensions = read_tables(
        spark, data_dir, "raw_orders", "raw_deliveries", HUB.table, COURIER.table
    )
    views_by_name = {
        "vw_recent_raw": logs.recent_raw(orders, deliveries),
        **views.build_raw_log_views(deliveries, *dimensions),
    }
    views.publish_views(views_by_name)
    return views.view_coverage({name: spark.table(name) for name in views_by_name})


def export_views_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four reporting views as CSV and read the daily hub report back from its files."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    tables = map(warehouse.read, ("raw_deliveries", HUB.table, COURIER.table))
    views_by_name = views.build_raw_log_views(*tables)
    views.publish_views(views_by_name)
    exports = views.export_views(
        spark, list(views_by_name), f"{warehouse.root}/exports"
    )
    return exports["vw_kpi_daily_by_hub"]


def archive_raw_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the raw delivery log partitioned by event date and summarize the partitions."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    table = archive.archive_table(spark, warehouse.root)
    return archive.summarize_archived_days(
        archive.write_archive(table, warehouse.read("raw_deliveries"))
    )


def restate_late_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Publish the daily report as of ``cutoff``, apply late events and return the restated days."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    report_table = restatement.daily_report_table(spark, warehouse.root)
    deliveries = staging.valid_only(warehouse.read("raw_deliveries"))
    before_cutoff = deliveries.filter(F.col("ingest_ts_ist") < time_literal(cutoff))
    report_table.create_if_absent(restatement.daily_report(before_cutoff))
    return restatement.restate(report_table, deliveries)


def _load_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    previous_max_key = max_key_subquery(warehouse.read(dimension.table), dimension.key)
    deliveries = staging.valid_only(warehouse.read("raw_deliveries"))
    star.add_members(warehouse, dimension, deliveries, utc_now())
    return (
        warehouse.read(dimension.table)
        .withColumn("is_new", F.col(dimension.key) > previous_max_key)
        .drop("created_at")
        .orderBy(dimension.key)
    )


def _land_both_feeds(warehouse: Warehouse, data_dir: str) -> None:
    orders, deliveries = read_tables(
        warehouse.spark, data_dir, "order_feed", "delivery_feed"
    )
    run_concurrently(
        warehouse.spark,
        lambda: landing.land(warehouse, landing.ORDERS, orders),
        lambda: landing.land(warehouse, landing.DELIVERIES, deliveries),
    )
