"""Readers for the input folder, where each table is a file or folder named ``<name>.parquet``.

A warehouse folder can also be used as input. Its tables then consist of the seed data plus
everything landed or loaded since.
"""

from pyspark.sql import DataFrame, SparkSession

from dropmart.operators.staging import valid_only
from dropmart.schemas import INPUT_TABLES
from dropmart.sources.folders import glob_paths, read_text_file, write_text_file
from dropmart.sources.tables import Table


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def record_source_dir(spark: SparkSession, warehouse_dir: str, data_dir: str) -> None:
    """Record the input folder that seeds a warehouse in its ``_source`` file."""
    write_text_file(spark, f"{warehouse_dir}/_source", glob_paths(spark, data_dir)[0])


def resolve_seed_path(
    spark: SparkSession,
    warehouse_dir: str,
    table_name: str,
    source_dir: str | None = None,
) -> str | None:
    """Find a table's seed data, if any, in ``source_dir`` (default: the recorded input folder)."""
    source_dir = source_dir or read_text_file(spark, f"{warehouse_dir}/_source")
    return (
        next(iter(glob_paths(spark, input_path(source_dir, table_name))), None)
        if source_dir
        else None
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLES[table_name]
    path = input_path(data_dir, table_name)
    if not glob_paths(spark, path):
        seed_path = resolve_seed_path(spark, data_dir, table_name)
        table = Table(spark, f"{data_dir}/{table_name}", schema, history=seed_path)
        if seed_path or table.exists():
            return table.read()
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_valid(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the valid events from a raw log."""
    return valid_only(read_table(spark, data_dir, table_name))
