"""Lookup and creation of hub and courier dimension members.

Id matching is case- and accent-insensitive. An existing member keeps the spelling it was first
stored with; a new member uses its smallest spelling by code point.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.ids import normalize_id
from dropmart.functions.times import time_literal
from dropmart.operators.dedupe import first_per_key
from dropmart.operators.keys import assign_surrogate_keys, max_key_subquery
from dropmart.operators.validation import with_defaults


class Dimension(NamedTuple):
    """A dimension's table name and its surrogate key, business id and name columns."""

    table: str
    key: str
    id: str
    name: str


HUB = Dimension("dim_hub", "hub_key", "hub_id", "hub_name")
COURIER = Dimension("dim_courier", "courier_key", "courier_id", "courier_name")


def get_canonical_ids(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct non-null ids in ``df``, using the smallest spelling of each."""
    return _deduplicate_by_match_key(df, dimension).drop("_match")


def find_new_ids(df: DataFrame, members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the non-null ids in ``df`` that match no member, each in its smallest spelling."""
    existing_ids = members.select(normalize_id(dimension.id).alias("_match"))
    return (
        _deduplicate_by_match_key(df, dimension)
        .join(existing_ids, "_match", "left_anti")
        .drop("_match")
    )


def build_new_members(
    new_ids: DataFrame, members: DataFrame, dimension: Dimension, loaded_at: datetime
) -> DataFrame:
    """Build dimension rows for new ids, with keys above the current maximum and active by default."""
    keyed = assign_surrogate_keys(
        new_ids, dimension.key, dimension.id, max_key_subquery(members, dimension.key)
    )
    defaults = {
        dimension.name: F.lit(None).cast("string"),
        "is_active": F.lit(1),
        "created_at": time_literal(loaded_at),
    }
    return with_defaults(keyed, defaults)


def with_surrogate_key(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the matching member's surrogate key to each row, or null if there is no match."""
    return _join_members(df, members, dimension, dimension.key, dimension.key)


def with_canonical_id(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace each id with its spelling in the dimension, leaving unmatched ids unchanged."""
    joined = _join_members(df, members, dimension, dimension.id, "_spelling")
    return joined.withColumn(dimension.id, F.coalesce("_spelling", dimension.id)).drop(
        "_spelling"
    )


def _deduplicate_by_match_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    distinct_ids = (
        df.select(dimension.id).filter(F.col(dimension.id).isNotNull()).distinct()
    )
    # A min() here would be merged with the distinct() into one sort-based aggregation of all rows.
    keyed = distinct_ids.withColumn("_match", normalize_id(dimension.id))
    return first_per_key(keyed, ["_match"], dimension.id)


def _join_members(
    df: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    lookup_col: str,
    output_col: str,
) -> DataFrame:
    # No broadcast hint, since the courier dimension grows with the data. Spark broadcasts a
    # dimension whose files are small, and otherwise splits skewed partitions at run time.
    join_key = normalize_id(dimension.id)
    lookup = members.select(
        join_key.alias("_match"), F.col(lookup_col).alias(output_col)
    )
    return (
        df.withColumn("_match", join_key).join(lookup, "_match", "left").drop("_match")
    )
