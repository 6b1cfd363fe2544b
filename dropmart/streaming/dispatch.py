"""Stream-stream join of orders to their courier assignments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropmart.functions.events import is_event_type
from dropmart.functions.times import SECOND, elapsed, time_slot
from dropmart.sources.tables import Table
from dropmart.streaming.sinks import start_stream

# An assignment counts as a dispatch if it occurs within this interval after order creation.
DISPATCH_WITHIN = timedelta(minutes=60)

# Number of salt buckets on each side of the join. Changing it invalidates existing checkpoints.
_SALT_BUCKETS = 3

_DISPATCH_SCHEMA = """raw_order_id bigint, raw_delivery_id bigint, order_id string, delivery_id string,
    wait_seconds bigint"""


def dispatch_table(spark: SparkSession, root: str) -> Table:
    """Return the dispatch table: one null-delivery row per created order, plus one per match."""
    return Table(spark, f"{root}/dispatches", StructType.fromDDL(_DISPATCH_SCHEMA))


def stream_dispatches(
    orders: DataFrame,
    deliveries: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join the streams of valid order and delivery events and write the result to ``table``.

    The join key includes an hourly time bucket as well as the order id. This spreads a repeatedly
    sent order across state keys and compares each event only with those close to it in time. To
    handle skew within one hour, both sides are salted. Each combination of creation salt and
    assignment salt has its own join key, so every pair of events is still compared exactly once.
    """
    created = orders.filter(is_event_type("create")).selectExpr(
        "raw_order_id", "order_id", "event_ts_utc AS created_at"
    )
    assigned = deliveries.filter(is_event_type("assign")).selectExpr(
        "raw_delivery_id", "order_id", "delivery_id", "event_ts_utc AS assigned_at"
    )
    time_bucket = time_slot("created_at", DISPATCH_WITHIN)
    bucketed_orders = created.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    bucketed_assignments = assigned.withColumn(
        "slot", time_slot("assigned_at", DISPATCH_WITHIN)
    )
    matched_df = (
        _add_salt(bucketed_orders, "raw_order_id", "created_share", "assigned_share")
        .join(
            _add_salt(
                bucketed_assignments,
                "raw_delivery_id",
                "assigned_share",
                "created_share",
            ),
            ["order_id", "slot", "created_share", "assigned_share"],
        )
        .filter(
            F.expr("assigned_at - created_at").between(timedelta(0), DISPATCH_WITHIN)
        )
        .withColumn("wait_seconds", elapsed("created_at", "assigned_at", SECOND))
    )
    output_df = matched_df.unionByName(created, allowMissingColumns=True).select(
        table.schema.names
    )
    return start_stream(output_df, table, every=trigger_interval)


def dispatch_waits(table: Table) -> DataFrame:
    """Return all matches so far, plus the created orders that are still unmatched.

    A stream-stream outer join would need a watermark to finalize an order as unmatched. Resolving
    this at read time lets an assignment count no matter how late it arrives.
    """
    dispatches = table.read()
    matched_df = dispatches.filter("raw_delivery_id IS NOT NULL")
    unmatched_df = dispatches.filter("raw_delivery_id IS NULL").join(
        matched_df.select("raw_order_id").distinct(), "raw_order_id", "left_anti"
    )
    return matched_df.unionByName(unmatched_df)


def _add_salt(
    events: DataFrame, id_col: str, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Hash each event to a ``salt_col`` bucket and replicate it per ``other_salt_col`` bucket."""
    salted_df = events.withColumn(
        salt_col, F.pmod(F.hash(id_col), F.lit(_SALT_BUCKETS))
    )
    return salted_df.withColumn(
        other_salt_col, F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
