"""Skew-tolerant many-to-one joins against per-key summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its ``summary`` row using null-safe equality on ``join_keys``.

    ``df`` may be heavily skewed. Adaptive query execution splits a skewed partition only if the
    join has its own shuffles, not if it shares them with an upstream or downstream aggregation on
    the same key. A null-safe join always has its own shuffles, so it can always be split.
    """
    aliases = {name: f"_summary_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
