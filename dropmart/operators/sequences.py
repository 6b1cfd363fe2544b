"""Skew-tolerant window operations: lag and lead lookups, row numbering and as-of joins.

A window sends all rows of a key to one task. Here the rows of *hot* keys are first split into
contiguous slices, windows run per key and slice, and one summary row per slice carries state across
slice boundaries. Other keys have a single slice, so without hot keys this is one plain window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.session import get_shuffle_partitions
from dropmart.sources.folders import materialize

_SLICE = "_slice"
_MIN_HOT_ROWS = 10_000
_MAX_HOT_KEYS = 2_000

# Slices are hash-partitioned later, and several small slices balance better than one large one.
_SLICES_PER_PARTITION = 3


def split_hot_keys(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Split hot keys into slices for :func:`with_nearest_non_null` and :func:`with_row_number`.

    Keys must be non-null. A key is hot if it has more rows than an average shuffle partition. Its
    rows are range-partitioned by ``order`` and materialized to keep slices stable across retries.
    """
    unsliced = df.withColumn(_SLICE, F.lit(None).cast("int"))
    hot_hashes = _find_hot_key_hashes(df, key)
    if not hot_hashes:
        return unsliced
    is_hot = F.xxhash64(key).isin(hot_hashes)
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    partitioned = df.filter(is_hot).repartitionByRange(num_slices, key, *order)
    sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    return unsliced.filter(~is_hot).unionByName(sliced)


def with_nearest_non_null(
    sliced: DataFrame,
    key: str,
    order: Sequence[str],
    output_col: str,
    value: Column,
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` within each key, or the next one if ``ahead`` is set."""
    direction, nearest_by = (F.desc, F.min_by) if ahead else (F.asc, F.max_by)

    def lag_non_null(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    boundary_value = nearest_by(value, F.when(value.isNotNull(), F.struct(*order)))
    carryover = _aggregate_hot_slices(sliced, key, boundary_value).select(
        key, _SLICE, lag_non_null(F.col("_summary"), [key], [_SLICE]).alias("_entering")
    )
    return (
        sliced.withColumn(output_col, lag_non_null(value, [key, _SLICE], order))
        .join(carryover, [key, _SLICE], "left")
        .withColumn(output_col, F.coalesce(output_col, "_entering"))
        .drop("_entering")
    )


def with_row_number(
    sliced: DataFrame, key: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    prior_slices = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = _aggregate_hot_slices(sliced, key, F.count("*")).select(
        key, _SLICE, F.sum("_summary").over(prior_slices).alias("_offset")
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(key, _SLICE).orderBy(*order)
    )
    return (
        sliced.withColumn(output_col, slice_row_number)
        .join(offsets, [key, _SLICE], "left")
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("_offset"))
        .drop("_offset")
    )


def asof_join(
    events: DataFrame, states: DataFrame, key: str, time: str, tiebreak_col: str
) -> DataFrame:
    """Join each event to the latest state with the same ``key`` at or before its ``time``.

    Both sides must have non-null ``key`` and ``time`` columns. Ties between states are resolved by
    the highest ``tiebreak_col``, a ``bigint``. Unmatched events get nulls. The two sides are
    unioned into one sequence per key, which avoids a many-to-many join of events and states.
    """
    event_cols = [name for name in events.columns if name not in (key, time)]
    state_cols = [name for name in states.columns if name not in (key, time)]
    state_rows = states.select(
        key,
        time,
        F.lit(False).alias("_is_event"),
        F.col(tiebreak_col).alias("_tiebreak"),
        F.struct(*state_cols).alias("_state"),
    )
    # The hash does not affect the result; it lets events with one timestamp span several slices.
    event_rows = events.withColumns(
        {"_is_event": F.lit(True), "_tiebreak": F.xxhash64(time, *event_cols)}
    )
    order = [time, "_is_event", "_tiebreak"]
    merged = split_hot_keys(
        event_rows.unionByName(state_rows, allowMissingColumns=True), key, order
    )
    matched = with_nearest_non_null(merged, key, order, "_match", F.col("_state"))
    return matched.filter("_is_event").select(*events.columns, "_match.*")


def _aggregate_hot_slices(sliced: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate to one row per hot-key slice: a few per shuffle partition, plus one per hot key."""
    hot_rows = sliced.filter(F.col(_SLICE).isNotNull())
    return hot_rows.groupBy(key, _SLICE).agg(agg_expr.alias("_summary"))


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Find hot-key hashes with a fixed-size top-k sketch.

    Approximation errors affect only load balancing, never the results.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    k = min(num_partitions, _MAX_HOT_KEYS)
    sketch = F.call_function("approx_top_k", F.xxhash64(key), F.lit(k), F.lit(16 * k))
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    threshold = max(_MIN_HOT_ROWS, total_rows / num_partitions)
    return [key_hash for key_hash, count in top_keys or [] if count > threshold]
