"""Surrogate key generation for new rows.

Both methods derive keys from row values alone, independent of which task processes them, so keys
are deterministic across task retries. Neither needs a single-partition sort.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.session import get_shuffle_partitions
from dropmart.sources.folders import materialize


def max_key_subquery(df: DataFrame, key_col: str) -> Column:
    """Return the maximum existing key, or 0 if there is none, as a scalar subquery."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()


def assign_sequential_keys(
    df: DataFrame,
    key_col: str,
    order: Sequence[str | Column],
    after: int = 0,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive keys starting at ``after + 1``, sorted by ``order``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Materializing them keeps the
    partitions stable across task retries. Each partition is then offset by the row count of the
    preceding partitions.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize_fn(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - min_row_id
        after += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return numbered.select(*df.columns, (F.col("_place") + offset).alias(key_col))


def assign_surrogate_keys(
    df: DataFrame, key_col: str, id_col: str, after: Column
) -> DataFrame:
    """Add unique keys greater than ``after``. Values of ``id_col`` must be unique.

    Rows are hashed into n buckets, one per shuffle partition. Bucket i numbers its own rows and
    assigns the keys i, i + n, i + 2n and so on, so the keys may have gaps.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(id_col), F.lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(id_col)).cast("bigint")
    )
    return df.withColumn(
        key_col, (row_number - 1) * num_buckets + bucket + 1
    ).withColumn(key_col, F.col(key_col) + after)
