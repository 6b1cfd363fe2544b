"""Access to the stored tables of a warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart import schemas
from dropmart.sources.folders import glob_paths, resolve_output_folder
from dropmart.sources.inputs import input_path, record_source_dir, resolve_seed_path
from dropmart.sources.tables import Table

_TABLE_SCHEMAS = {
    "raw_orders": schemas.extend_schema(schemas.RAW_ORDERS, message_no=schemas.BIGINT),
    "raw_deliveries": schemas.extend_schema(
        schemas.RAW_DELIVERIES, message_no=schemas.BIGINT
    ),
    "quarantined_orders": schemas.extend_schema(
        schemas.ORDER_FEED, reason=schemas.TEXT
    ),
    "quarantined_deliveries": schemas.extend_schema(
        schemas.DELIVERY_FEED, reason=schemas.TEXT
    ),
    "stg_orders": schemas.STG_ORDERS,
    "stg_deliveries": schemas.STG_DELIVERIES,
    "dim_hub": schemas.DIM_HUB,
    "dim_courier": schemas.DIM_COURIER,
    "dim_date": schemas.DIM_DATE,
    "fact_delivery": schemas.FACT_DELIVERY,
    "courier_history": schemas.COURIER_HISTORY,
    "load_ledger": schemas.LOAD_LEDGER,
}

STAR_TABLES = ("dim_hub", "dim_courier", "dim_date", "fact_delivery")
BUILT_TABLES = ("stg_orders", "stg_deliveries", *STAR_TABLES)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under ``root``, one directory per table.

    Attributes:
        source: Input directory whose raw logs and dimensions seed the tables of the same name.
            Seed data is read in place and never modified. Defaults to the directory last passed
            to :func:`open_warehouse` for this warehouse.
        keeps_staging: Whether loads write their staged delivery events. The star schema does not
            need them, and writing them takes about as long as writing the fact table.
    """

    spark: SparkSession
    root: str
    source: str | None = None
    keeps_staging: bool = True

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        seed_path = None
        if name in schemas.INPUT_TABLES:
            seed_path = resolve_seed_path(self.spark, self.root, name, self.source)
        return Table(
            self.spark, f"{self.root}/{name}", _TABLE_SCHEMAS[name], history=seed_path
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def staged_deliveries(self) -> DataFrame:
        """Return the staged events or, without a staging table, raw events that have a fact row."""
        staging_table = self.table("stg_deliveries")
        if staging_table.exists():
            return staging_table.read()
        loaded_ids = self.read("fact_delivery").selectExpr("fact_id AS raw_delivery_id")
        events = self.read("raw_deliveries").join(
            loaded_ids, "raw_delivery_id", "left_semi"
        )
        return events.select(staging_table.schema.names)

    def without_new_staging(self) -> "Warehouse":
        """Return a copy whose loads update an existing staging table but never create one."""
        return replace(self, keeps_staging=self.table("stg_deliveries").exists())

    def table_counts(self, names: Sequence[str] = BUILT_TABLES) -> DataFrame:
        """Return ``row_count`` per ``table_name``, by default for staging and the star schema."""
        counts = [
            self.read(name).select(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        ]
        return reduce(DataFrame.unionByName, counts)

    def reconcile_counts(self) -> DataFrame:
        """Return one row with ``staging_rows`` and ``fact_rows``, which match after every load."""
        staged = self.staged_deliveries()
        facts = self.read("fact_delivery")
        return staged.agg(F.count("*").alias("staging_rows")).withColumn(
            "fact_rows", facts.agg(F.count("*")).scalar()
        )


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``out_dir`` or a temporary directory, seeded from ``data_dir``."""
    if not glob_paths(spark, input_path(data_dir, "*")):
        raise FileNotFoundError(f"No input tables in {data_dir}")
    root = resolve_output_folder(spark, out_dir)
    record_source_dir(spark, root, data_dir)
    return Warehouse(spark, root, data_dir)
