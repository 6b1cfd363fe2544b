"""Entry points that read a loaded warehouse from its directory alone, without modifying it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dropmart.plans import views
from dropmart.plans.warehouse import Warehouse
from dropmart.reports import kpis, star


def _bind_star_report(
    report: Callable[..., DataFrame], *dimensions: str
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: report(
        *map(warehouse.read, ("fact_delivery", *dimensions))
    )


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "kpi_overall": lambda warehouse: kpis.kpi_overall(warehouse.staged_deliveries()),
    "kpi_by_hub": lambda warehouse: kpis.kpi_by_hub(warehouse.staged_deliveries()),
    "top_couriers": lambda warehouse: kpis.top_couriers(warehouse.staged_deliveries()),
    "kpi_summary": lambda warehouse: kpis.kpi_summary(warehouse.staged_deliveries()),
    "kpi_daily": _bind_star_report(star.kpi_daily, "dim_date"),
    "kpi_daily_by_hub": _bind_star_report(star.kpi_daily_by_hub, "dim_date", "dim_hub"),
    "kpi_by_courier": _bind_star_report(star.kpi_by_courier, "dim_courier"),
    "fact_detail": _bind_star_report(star.fact_detail, "dim_hub", "dim_courier"),
    "reconcile_counts": Warehouse.reconcile_counts,
}


def report_warehouse(
    spark: SparkSession, warehouse_dir: str, *, report: str = "kpi_overall"
) -> DataFrame:
    """Run the named report over all data loaded into the warehouse."""
    if report not in REPORTS:
        raise ValueError(f"No report {report!r}; choose one of {', '.join(REPORTS)}")
    return REPORTS[report](_open_loaded_warehouse(spark, warehouse_dir))


def export_warehouse(
    spark: SparkSession, warehouse_dir: str, export_dir: str
) -> DataFrame:
    """Publish the five views, export them as CSV and return each export's row and event counts."""
    views_by_name = views.build_star_views(_open_loaded_warehouse(spark, warehouse_dir))
    views.publish_views(views_by_name)
    return views.view_coverage(
        views.export_views(spark, list(views_by_name), export_dir)
    )


def _open_loaded_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("fact_delivery").exists():
        raise FileNotFoundError(f"No loaded warehouse in {warehouse_dir}")
    return warehouse
