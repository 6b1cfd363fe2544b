"""An index of the event keys in a raw log, partitioned by event day.

The event time is part of the key, so a batch can only duplicate events from the days it covers. The
index lets ingestion read the keys for just those days instead of scanning the full history.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from dropmart.functions.dates import day_of
from dropmart.session import session_settings
from dropmart.sources.tables import Table

_DAY_COLUMN = "event_day"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_keys_for_days(
    log: Table, key_exprs: Mapping[str, Column], days: Sequence[date]
) -> DataFrame:
    """Read the log's event keys for ``days``. ``key_exprs`` maps key column names to expressions.

    The index is first updated with rows added to the log since the last call. Each index write is
    labelled with a checkpoint (the log version and the commit to resume from), so a crash cannot
    cause a commit to be skipped.
    """

    def read_keys_since(commit: int) -> DataFrame:
        key_cols = (expr.alias(name) for name, expr in key_exprs.items())
        keys = log.read(since=commit).select(
            *key_cols, day_of("event_ts_utc").alias(_DAY_COLUMN)
        )
        return keys.hint("rebalance", _DAY_COLUMN)

    version = log.version()
    commits = log.current_commits()
    all_keys = read_keys_since(0)
    checkpoint = f"{version}.{commits[-1].number + 1 if commits else 1}"
    index = Table(
        log.spark, f"{log.path}_keys", all_keys.schema, partition_by=[_DAY_COLUMN]
    )
    last_checkpoint = [".", *(commit.label for commit in index.current_commits())][-1]
    indexed_version, next_commit = last_checkpoint.split(".")
    # Cap listing parallelism; otherwise Spark launches one task per partition directory.
    listing_parallelism = str(log.spark.sparkContext.defaultParallelism)
    with session_settings(log.spark, {_LISTING_PARALLELISM_CONF: listing_parallelism}):
        if indexed_version != version:
            index.replace(all_keys, checkpoint)
        elif last_checkpoint != checkpoint:
            index.append(read_keys_since(int(next_commit)), checkpoint)
        return index.read_partitions(days).drop(_DAY_COLUMN)
