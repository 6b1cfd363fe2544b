"""Builders for small input tables. All test data is synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from dropmart.functions.times import LOCAL_OFFSET
from dropmart.schemas import INPUT_TABLES

NOON = datetime(2025, 1, 10, 12)


def at(minutes: float = 0, **offsets: float) -> datetime:
    """Return a timestamp offset from the reference time ``NOON``."""
    return NOON + timedelta(minutes=minutes, **offsets)


def make_delivery(
    raw_id: int, event_type: str = "drop", time: datetime = NOON, **overrides
) -> dict:
    event = {
        "raw_delivery_id": raw_id,
        "delivery_id": f"D{raw_id}",
        "order_id": f"O{raw_id}",
    }
    return event | _event_metadata(event_type, time) | overrides


def order(
    raw_id: int, event_type: str = "create", time: datetime = NOON, **overrides
) -> dict:
    return (
        {"raw_order_id": raw_id, "order_id": f"O{raw_id}"}
        | _event_metadata(event_type, time)
        | overrides
    )


def make_message(message_no: int, event: dict, **overrides) -> dict:
    """Build the feed message that would be ingested as ``event``."""
    return event | {"message_no": message_no, "received_utc": at(days=1)} | overrides


def make_member(
    dimension: str, key: int, member_id: str, name: str | None = None, active: int = 1
) -> dict:
    fields = {
        f"{dimension}_key": key,
        f"{dimension}_id": member_id,
        f"{dimension}_name": name,
    }
    return fields | {"is_active": active, "created_at": at(days=-100)}


def make_courier_edit(
    update_no: int, courier_id: str, time: datetime, name: str | None, active: int = 1
) -> dict:
    fields = {"courier_id": courier_id, "courier_name": name, "is_active": active}
    return {"update_no": update_no, "changed_utc": time} | fields


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_TABLES[name], rows), INPUT_TABLES[name]
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[column] for row in df.collect()]


def _event_metadata(event_type: str, time: datetime) -> dict:
    return {
        "src_system": "test",
        "event_type": event_type,
        "event_ts_utc": time,
        "ingest_ts_ist": time + LOCAL_OFFSET,
        "payload_json": "{}",
        "is_valid": 1,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))
