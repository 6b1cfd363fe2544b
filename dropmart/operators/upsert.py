"""Upserts keyed on a business id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions.ids import normalize_id


def upsert(
    target: DataFrame, source: DataFrame, id_col: str, update_cols: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result with an ``outcome`` for every row.

    Ids must be non-null and unique on each side; matching is case- and accent-insensitive. Matched
    rows take ``update_cols`` from the source, including nulls, and keep their other columns.
    Unmatched source rows are inserted with nulls for missing columns. ``outcome`` is ``inserted``,
    ``updated`` (only if a value changed) or ``unchanged``.
    """
    old = target.select(
        normalize_id(id_col).alias("_match"), F.struct("*").alias("old")
    )
    new = source.select(
        normalize_id(id_col).alias("_match"), F.struct("*").alias("new")
    )
    is_insert = F.col("old").isNull()
    is_target_only = F.col("new").isNull()

    def merge_column(name: str) -> Column:
        before = F.col(f"old.{name}")
        after = F.col(f"new.{name}")
        if name in update_cols:
            return F.when(is_target_only, before).otherwise(after)
        return (
            F.when(is_insert, after).otherwise(before)
            if name in source.columns
            else before
        )

    before, after = (
        F.struct(*(f"{side}.{name}" for name in update_cols)) for side in ("old", "new")
    )
    outcome = (
        F.when(is_insert, "inserted")
        .when(is_target_only | (before == after), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, "_match", "full").select(
        *(merge_column(name).alias(name) for name in target.columns),
        outcome.alias("outcome"),
    )
