"""Streaming message ingestion and star schema loads that reuse the batch job logic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dropmart.functions.times import utc_now
from dropmart.plans.landing import Feed, land
from dropmart.plans.star import Load, load_star
from dropmart.plans.warehouse import Warehouse
from dropmart.streaming.sinks import start_stream


def stream_landing(
    messages: DataFrame, warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of messages into a raw log.

    Event keys are deduplicated against the log itself. This covers its initial rows and rows from
    batch ingestion, which would be missing from streaming state.
    Ingestion skips messages it has already processed, so a retried batch is simply run again.
    """
    return start_stream(
        messages,
        warehouse.table(feed.log),
        lambda batch_df, _: land(warehouse, feed, batch_df),
        every=every,
        done=lambda _: False,
    )


def stream_star(
    raw_deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load the staging, dimension and fact tables from a stream of raw delivery events.

    The streaming checkpoint replaces the load ledger, so maintain a warehouse with either this
    stream or incremental batch loads, not both.
    """
    return start_stream(
        raw_deliveries,
        warehouse.table("fact_delivery"),
        lambda batch_df, label: load_star(warehouse, Load(label, batch_df, utc_now())),
        every=every,
    )
