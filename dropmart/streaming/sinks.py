"""Streaming sinks with exactly-once micro-batch writes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dropmart.session import session_settings
from dropmart.sources.tables import Table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Keyed tables are merge-on-read, so a stream compacts a table once it has this many commits.
COMPACT_AFTER_COMMITS = 16


def append_batch(table: Table, rows: DataFrame, label: str) -> None:
    """Append a micro-batch idempotently. Its commit survives compaction to record the label."""
    table.append(rows, label)
    if table.key and len(table.current_commits()) >= COMPACT_AFTER_COMMITS:
        table.compact()


def start_stream(
    rows: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, str], object] | None = None,
    *,
    mode: str = "append",
    every: str | None = None,
    done: Callable[[str], bool] | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` per micro-batch; the default appends to ``target``.

    After a crash, Spark retries the last batch with the same label. The write is skipped if
    ``done(label)`` is true, which by default checks ``target`` for a commit with that label. The
    checkpoint is stored in ``target``'s directory so that the two stay in sync.

    Args:
        mode: The output mode; ``update`` emits the changed rows of an aggregation.
        every: The processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available data and stops.
    """
    write_batch, done = write_batch or partial(append_batch, target), done or target.has

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id[:8]}-{batch_id}"
        if done(label):
            # The batch must be evaluated to update the state store, even with nothing to write.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(process_batch)
    )
    with session_settings(rows.sparkSession, _ROCKSDB_STATE_CONF):
        return writer.start(checkpointLocation=f"{target.path}/_checkpoint")
