"""Deduplication by key, within a batch and against previously stored records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest ``order`` value for each key.

    Spark plans this as a partial group limit before the shuffle, so each task emits one row per
    key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_existing_keys(
    stored_keys: DataFrame, batch: DataFrame, key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the ``stored_keys`` that also occur in ``batch``.

    ``key_exprs`` maps key column names to expressions. The batch is on the right of the semi join,
    so Spark broadcasts its keys when it is small and filters the stored keys without a shuffle.
    """
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    return stored_keys.join(batch.select(key_cols), list(key_exprs), "left_semi")


def deduplicate_new_records(
    batch: DataFrame,
    existing_keys: DataFrame,
    key_exprs: Mapping[str, Column],
    arrival_col: str,
) -> DataFrame:
    """Return the first row of ``batch`` for each key that is not in ``existing_keys``."""
    deduplicated = first_per_key(
        batch.withColumns(dict(key_exprs)), list(key_exprs), arrival_col
    )
    return deduplicated.join(existing_keys, list(key_exprs), "left_anti").drop(
        *key_exprs
    )
