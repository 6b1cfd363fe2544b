"""Validation of incoming rows against the target table's schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from dropmart.functions.payloads import is_valid_json
from dropmart.functions.times import round_to_millis
from dropmart.schemas import MAX_CHARS


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_cols}
    )


def conform_to_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Round timestamps to milliseconds and numbers to their field's type, half away from zero."""
    conversions = {}
    for field in fields:
        if isinstance(field.dataType, TimestampNTZType):
            conversions[field.name] = round_to_millis(field.name)
        elif isinstance(field.dataType, NumericType):
            conversions[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(conversions)


def rejection_reason(fields: Sequence[StructField]) -> Column:
    """Return a row's violations, e.g. ``order_id:missing,currency:too_long``, or null if valid."""
    violations = [
        F.concat(F.lit(f"{field.name}:"), _field_violation(field)) for field in fields
    ]
    return F.nullif(F.concat_ws(",", *violations), F.lit(""))


def is_valid_row(fields: Sequence[StructField]) -> Column:
    """Check whether a row passes validation for every field."""
    return F.coalesce(*map(_field_violation, fields)).isNull()


def find_violations(
    df: DataFrame, fields: Sequence[StructField], id_col: str
) -> DataFrame:
    """Return one row per invalid value, with its ``id_col``, ``column_name`` and ``violation``."""
    checked = df.select(
        id_col, *(_field_violation(field).alias(field.name) for field in fields)
    )
    by_column = F.create_map(
        *(expr for f in fields for expr in (F.lit(f.name), F.col(f.name)))
    )
    unpivoted = checked.select(
        id_col, F.explode(by_column).alias("column_name", "violation")
    )
    return unpivoted.filter("violation IS NOT NULL")


def _field_violation(field: StructField) -> Column:
    value = F.col(field.name)
    violation = F.when(
        value.isNull(), F.lit(None if field.nullable else "missing").cast("string")
    )
    if field.name in MAX_CHARS:
        return violation.when(F.length(value) > MAX_CHARS[field.name], "too_long")
    if isinstance(field.dataType, NumericType):
        return violation.when(value.try_cast(field.dataType).isNull(), "out_of_range")
    if field.name.endswith("_json"):
        return violation.when(~is_valid_json(value), "bad_json")
    return violation
