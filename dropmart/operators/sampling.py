"""Deterministic uniform sampling without replacement.

Each row's unique id is hashed with the seed, and the rows with the smallest hashes are selected. A
given seed produces the same sample regardless of input order, partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.operators.joins import join_summary
from dropmart.sources.folders import materialize


def sample_rows(df: DataFrame, id_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows, or return all rows if there are fewer."""
    return df.orderBy(_sampling_hash(id_col, seed), id_col).limit(size)


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group, adding the group's total row count as ``group_rows``.

    A per-group histogram of hash bit lengths gives an upper bound on the sampled hashes. Only rows
    within that cutoff, at most about twice ``size``, are shuffled and ranked.
    """
    row_hash = _sampling_hash(id_col, seed)
    bucketed = df.withColumn("_digits", F.floor(F.log2(row_hash + 1.0)))
    group_window = Window.partitionBy(group_col)
    preceding_count = F.sum("count").over(group_window.orderBy("_digits")) - F.col(
        "count"
    )
    cutoffs = (
        bucketed.groupBy(group_col, "_digits")
        .count()
        .withColumn("_needed", preceding_count < size)
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("group_rows"),
            F.max(F.when(F.col("_needed"), F.col("_digits"))).alias("_cutoff"),
        )
    )
    return (
        join_summary(bucketed, materialize(cutoffs), [group_col])
        .filter("_digits <= _cutoff")
        .withColumn(
            "_place", F.row_number().over(group_window.orderBy(row_hash, id_col))
        )
        .filter(F.col("_place") <= size)
        .select(*df.columns, "group_rows")
    )


def _sampling_hash(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
