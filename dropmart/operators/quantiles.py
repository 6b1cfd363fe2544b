"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.operators.joins import join_summary
from dropmart.sources.folders import materialize

# Values in a bucket differ by at most about 1%. The full bigint range needs under 9,000 buckets.
_BUCKETS_PER_LOG_UNIT = 100


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``value_count`` and the given ``percentiles``, e.g. ``{"p90": 90}``.

    A quantile is the smallest observed value with at least that percentage of the group's non-null
    values at or below it. No group is fully sorted or collected. The first pass builds a log-scale
    histogram and finds the bucket containing each target rank; the second counts each distinct
    value in only those buckets. ``df`` is evaluated once per pass.
    """
    bucketed = df.select(
        *group_cols, value_col, _log_bucket(value_col).alias("_bucket")
    ).dropna(subset=[value_col])
    target_buckets = materialize(
        _find_quantile_buckets(bucketed, group_cols, percentiles)
    )
    candidates = (
        join_summary(bucketed, target_buckets, [*group_cols, "_bucket"])
        .groupBy(*group_cols, "value_count", "_percent", "_rank_in_bucket", value_col)
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "_percent").orderBy(value_col)
    )
    at_or_above_rank = candidates.withColumn("_seen", running_count).filter(
        "_seen >= _rank_in_bucket"
    )
    return at_or_above_rank.groupBy(*group_cols, "value_count").agg(
        *(
            F.min(F.when(F.col("_percent") == percentile, F.col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _log_bucket(value_col: str) -> Column:
    value = F.col(value_col).cast("double")
    return (F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT).cast("int")


def _find_quantile_buckets(
    bucketed: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Find the bucket containing each percentile of each group, and its rank within that bucket."""
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        bucketed.groupBy(*group_cols, "_bucket")
        .count()
        .withColumns(
            {
                "_below": F.sum("count").over(group_window.orderBy("_bucket"))
                - F.col("count"),
                "value_count": F.sum("count").over(group_window),
            }
        )
    )
    target_rank = F.expr("greatest((value_count * _percent + 99) div 100, 1)")
    return (
        histogram.withColumn(
            "_percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("_rank_in_bucket", target_rank - F.col("_below"))
        .filter("_rank_in_bucket BETWEEN 1 AND count")
        .select(*group_cols, "value_count", "_bucket", "_percent", "_rank_in_bucket")
    )
