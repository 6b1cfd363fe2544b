"""Backfill a streaming job's tables by replaying historical rows through it.

A file stream cannot split a file, does not detect rewritten files and guarantees no ordering. New
rows are therefore copied, by sequence number range, to a staging table (the inbox) the job reads.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropmart.session import run_concurrently
from dropmart.sources.folders import list_file_versions
from dropmart.sources.tables import Table

_NUM_REPLAY_RANGES = 3

# Takes one streaming DataFrame per backlog and starts a self-terminating query.
QueryStarter = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class Backlog:
    """A Parquet dataset to replay, which may grow between replays.

    Attributes:
        schema: The columns to read.
        identity: The key columns used to skip staged rows. The first must be a sequence number.
    """

    spark: SparkSession
    path: str
    schema: StructType
    identity: Sequence[str]


def replay(
    start_query: QueryStarter, backlogs: Sequence[Backlog], staging_dir: str
) -> None:
    """Run a streaming job over unprocessed rows in sequence order, stopping after each range.

    Only new or modified files are read. The job always resumes from its checkpoint, so a replay
    can be rerun after a failure or after more rows have arrived.
    """
    sources = run_concurrently(
        backlogs[0].spark, *(partial(_PendingFiles, b, staging_dir) for b in backlogs)
    )
    if not any(source.paths for source in sources):
        return
    for range_index in range(_NUM_REPLAY_RANGES):
        run_concurrently(
            backlogs[0].spark,
            *(partial(source.deliver, range_index) for source in sources),
        )
        start_query(*(source.stream() for source in sources)).awaitTermination()
    for source in sources:
        source.acknowledge()


class _PendingFiles:
    """Backlog files not yet processed by a completed replay."""

    def __init__(self, backlog: Backlog, staging_dir: str) -> None:
        spark = backlog.spark
        sequence_col = backlog.identity[0]
        self._identity = list(backlog.identity)
        self._inbox = Table(spark, f"{staging_dir}/by_{sequence_col}", backlog.schema)
        files_df = list_file_versions(spark, backlog.path)
        self._covered = Table(spark, f"{self._inbox.path}_files", files_df.schema)
        self._files = files_df.join(self._covered.read(), files_df.columns, "left_anti")
        versions = sorted(self._files.collect())
        self.paths = [version.path for version in versions]
        self._label = hashlib.sha256(repr(versions).encode()).hexdigest()[:16]
        self._rows = spark.read.schema(backlog.schema).parquet(*self.paths)
        bounds = (F.zeroifnull(agg_fn(sequence_col)) for agg_fn in (F.min, F.max))
        self._low, self._high = self._rows.agg(*bounds).first()

    def deliver(self, range_index: int) -> None:
        """Copy one equal-width range to the staging table, skipping rows already staged."""
        span = self._high - self._low + 1
        start, stop = (
            self._low - (-span * n // _NUM_REPLAY_RANGES)
            for n in (range_index, range_index + 1)
        )
        sequence_col = F.col(self._identity[0])
        in_range = (
            sequence_col.between(start, stop - 1) if start < stop else F.lit(False)
        )
        staged_df = self._inbox.read().filter(in_range)
        new_df = self._rows.filter(in_range).join(
            staged_df, self._identity, "left_anti"
        )
        self._inbox.append(new_df, f"{self._label}-{range_index}")

    def stream(self) -> DataFrame:
        """Read the staging table as a stream, excluding uncommitted rows from failed writes."""
        inbox = self._inbox
        commit_ids = [
            commit.path.rpartition("commit=")[2] for commit in inbox.commits()
        ]
        stream_df = inbox.spark.readStream.schema(inbox.schema).parquet(inbox.path)
        return stream_df.filter(F.col("commit").isin(commit_ids)).drop("commit")

    def acknowledge(self) -> None:
        """Mark these files as fully processed by the job."""
        self._covered.append(self._files, self._label)
