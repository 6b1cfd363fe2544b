"""Named views for ad-hoc SQL and export.

The reporting views can be built from a stored star schema or, if there is none, directly from
the raw log. Both definitions return the same rows.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions.times import utc_now
from dropmart.operators.staging import delivery_metrics, valid_only
from dropmart.plans.warehouse import STAR_TABLES, Warehouse
from dropmart.reports import kpis, logs, star
from dropmart.session import run_concurrently
from dropmart.sources.csv_files import read_csv, write_csv
from dropmart.sources.folders import write_text_file

Views = Mapping[str, DataFrame]


def build_star_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build all five views from the current snapshot of the warehouse tables."""
    hubs, couriers, dates, facts = map(warehouse.read, STAR_TABLES)
    return {
        "vw_recent_raw": logs.recent_raw(
            *map(warehouse.read, ("raw_orders", "raw_deliveries"))
        ),
        "vw_delivery_metrics": delivery_metrics(warehouse.staged_deliveries()),
        "vw_kpi_daily": star.kpi_daily(facts, dates),
        "vw_kpi_daily_by_hub": star.kpi_daily_by_hub(facts, dates, hubs),
        "vw_kpi_by_courier": star.kpi_by_courier(facts, couriers),
    }


def build_raw_log_views(
    raw_deliveries: DataFrame, hubs: DataFrame, couriers: DataFrame
) -> dict[str, DataFrame]:
    """Build the metrics view and the three KPI views, recomputed from the raw log on each query."""
    deliveries = valid_only(raw_deliveries)
    return {
        "vw_delivery_metrics": delivery_metrics(deliveries),
        "vw_kpi_daily": kpis.kpi_daily(deliveries),
        "vw_kpi_daily_by_hub": kpis.kpi_daily_by_hub(deliveries, hubs),
        "vw_kpi_by_courier": kpis.kpi_by_courier(deliveries, couriers),
    }


def publish_views(views: Views) -> None:
    """Register temporary views for ``spark.sql``, replacing any with the same name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def export_view(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Write a published view as CSV to ``folder/name`` and read the export back."""
    df = spark.table(name)
    write_csv(df, f"{folder}/{name}")
    return read_csv(spark, f"{folder}/{name}", df.schema)


def export_views(
    spark: SparkSession, names: list[str], folder: str
) -> dict[str, DataFrame]:
    """Export published views concurrently to a new versioned subdirectory of ``folder``.

    The ``LATEST`` pointer file is updated only after all views are written, so readers switch to
    the new version atomically and never see a partial export.
    """
    version = f"{utc_now():%Y%m%dT%H%M%S.%f}"
    tasks = (partial(export_view, spark, name, f"{folder}/{version}") for name in names)
    exports = run_concurrently(spark, *tasks)
    write_text_file(spark, f"{folder}/LATEST", version)
    return dict(zip(names, exports))


def view_coverage(views: Views) -> DataFrame:
    """Return each view's ``row_count`` and the number of raw ``events`` it covers."""

    def summarize_view(name: str, df: DataFrame) -> DataFrame:
        event_count = (
            F.sum("total_deliveries")
            if "total_deliveries" in df.columns
            else F.count("*")
        )
        return df.select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(event_count).alias("events"),
        )

    return reduce(DataFrame.unionByName, map(summarize_view, views, views.values()))
