"""Entry points that replay the tables in ``data_dir`` through a streaming job.

Rows are replayed in several batches, and each function returns the final state of the job's table.
Tables and checkpoints are written under ``out_dir``, so a later run resumes with only the new rows.
Without ``out_dir``, they go to a scratch folder that is deleted when the Spark application exits.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.operators.keys import max_key_subquery
from dropmart.operators.members import COURIER, HUB, Dimension
from dropmart.operators.staging import valid_only
from dropmart.plans import landing
from dropmart.plans.warehouse import open_warehouse
from dropmart.schemas import COST_COLUMNS, DELIVERY_BUSINESS_COLUMNS, INPUT_TABLES
from dropmart.sources.folders import resolve_output_folder
from dropmart.sources.inputs import input_path, read_table
from dropmart.streaming import dispatch, live_tables, loading
from dropmart.streaming.overdue import OverdueAlerts
from dropmart.streaming.replay import Backlog, replay

_EVENT_COLUMNS = ("event_type", "event_ts_utc")
_DROP_TIME_COLUMNS = ("promised_drop_utc", "actual_drop_utc")
_MESSAGE_KEY_COLUMNS = ("message_no", "received_utc")


def stream_ingest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the order feed as a stream, in queue order, and return the ingested rows."""
    return _replay_feed(spark, data_dir, out_dir, "order_feed", landing.ORDERS)


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the delivery feed as a stream, and return the ingested rows."""
    return _replay_feed(spark, data_dir, out_dir, "delivery_feed", landing.DELIVERIES)


def stream_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the star schema from the stream and return the facts, flagging new dimension members."""
    warehouse = open_warehouse(spark, data_dir, out_dir).without_new_staging()
    if warehouse.table("load_ledger").exists():
        raise ValueError(
            f"{warehouse.root} has had batch loads; a replay would double its facts"
        )
    events = _delivery_backlog(spark, data_dir, *DELIVERY_BUSINESS_COLUMNS)
    start_query = partial(loading.stream_star, warehouse=warehouse)
    replay(start_query, [events], f"{warehouse.root}/replayed/fact_delivery")

    def is_new_member(dimension: Dimension) -> Column:
        max_seed_key = max_key_subquery(
            read_table(spark, data_dir, dimension.table), dimension.key
        )
        return (F.col(dimension.key) > max_seed_key).eqNullSafe(True)

    return warehouse.read("fact_delivery").select(
        F.col("fact_id").alias("raw_delivery_id"),
        "hub_key",
        "courier_key",
        is_new_member(HUB).alias("new_hub"),
        is_new_member(COURIER).alias("new_courier"),
        "date_key",
        "delay_minutes",
        "is_on_time",
        "total_cost",
    )


def stream_delivery_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the current state of every delivery attempt."""
    events = _delivery_backlog(
        spark,
        data_dir,
        *_EVENT_COLUMNS,
        "delivery_id",
        "order_id",
        "courier_id",
        "hub_id",
        "status",
    )
    return _replay_into(live_tables.DELIVERY_STATE, events, out_dir)


def stream_kpi_daily_by_hub(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily KPIs per hub; late-arriving events update the day they belong to."""
    events = _delivery_backlog(
        spark, data_dir, "hub_id", *_DROP_TIME_COLUMNS, *COST_COLUMNS
    )
    return _replay_into(live_tables.DAILY_HUB_KPIS, events, out_dir).drop("hub_match")


def stream_hub_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each hub's drops and late drops in one-hour windows sliding every 15 minutes."""
    events = _delivery_backlog(
        spark, data_dir, *_EVENT_COLUMNS, "hub_id", *_DROP_TIME_COLUMNS
    )
    return _replay_into(live_tables.HUB_WINDOWS, events, out_dir)


def stream_courier_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize courier activity into shifts based on inactivity gaps."""
    events = _delivery_backlog(spark, data_dir, *_EVENT_COLUMNS, "courier_id")
    return live_tables.sessionize_shifts(
        _replay_into(live_tables.COURIER_ACTIVITY, events, out_dir)
    )


def stream_overdue_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on deliveries that were not dropped off within 30 minutes of the promised time."""
    root = resolve_output_folder(spark, out_dir)
    alerts = OverdueAlerts.under(spark, root)
    events = _delivery_backlog(
        spark, data_dir, *_EVENT_COLUMNS, "delivery_id", "promised_drop_utc"
    )
    replay(
        lambda df: alerts.start(valid_only(df)),
        [events],
        f"{root}/replayed/overdue_alerts",
    )
    return alerts.current()


def stream_dispatch_wait(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how long new orders wait for a courier, and list those not assigned within an hour."""
    root = resolve_output_folder(spark, out_dir)
    table = dispatch.dispatch_table(spark, root)
    orders = _raw_log_backlog(
        spark, data_dir, "raw_orders", *_EVENT_COLUMNS, "order_id"
    )
    deliveries = _delivery_backlog(
        spark, data_dir, *_EVENT_COLUMNS, "order_id", "delivery_id"
    )
    replay(
        lambda *raw_streams: dispatch.stream_dispatches(
            *map(valid_only, raw_streams), table
        ),
        [orders, deliveries],
        f"{root}/replayed/dispatches",
    )
    return dispatch.dispatch_waits(table)


def _raw_log_backlog(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Backlog:
    """Build a backlog of all rows in a raw log, selecting its id, ``is_valid`` and ``columns``."""
    log_schema = INPUT_TABLES[name]
    fields = [
        log_schema[column] for column in (log_schema.names[0], "is_valid", *columns)
    ]
    return Backlog(
        spark, input_path(data_dir, name), StructType(fields), log_schema.names[:1]
    )


def _delivery_backlog(spark: SparkSession, data_dir: str, *columns: str) -> Backlog:
    return _raw_log_backlog(spark, data_dir, "raw_deliveries", *columns)


def _replay_into(
    table: live_tables.LiveTable, events: Backlog, out_dir: str | None
) -> DataFrame:
    root = resolve_output_folder(events.spark, out_dir)
    replay(
        lambda df: table.start(valid_only(df), root),
        [events],
        f"{root}/replayed/{table.name}",
    )
    return table.under(events.spark, root).read()


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    feed: landing.Feed,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, out_dir)
    start_query = partial(loading.stream_landing, warehouse=warehouse, feed=feed)
    messages = Backlog(
        spark, input_path(data_dir, name), INPUT_TABLES[name], _MESSAGE_KEY_COLUMNS
    )
    replay(start_query, [messages], f"{warehouse.root}/replayed/{name}")
    return landing.landed_rows(warehouse, feed)
