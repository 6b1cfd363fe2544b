"""Test streaming jobs across micro-batches: late events, restarts and crash recovery."""

from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dropmart.plain_sql import load_plain_sql
from dropmart.schemas import INPUT_TABLES
from dropmart.session import session_settings
from dropmart.sources.inputs import input_path
from dropmart.streaming import dispatch, jobs, live_tables, loading, sinks
from dropmart.streaming.overdue import OverdueAlerts
from tests.comparing import assert_same_rows, run_sql
from tests.faults import crash_after_write, crash_before_write
from tests.rows import (
    at,
    make_delivery,
    make_message,
    order,
    table,
    collect_sorted,
    write_inputs,
)


class StreamSourceDir:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark, base_dir, name):
        (base_dir / name).mkdir()
        self.spark = spark
        self.name = name
        self.path = str(base_dir / name)
        self.stream = spark.readStream.schema(INPUT_TABLES[name]).parquet(self.path)

    def put(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return self.stream


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def events(spark, tmp_path):
    return StreamSourceDir(spark, tmp_path, "raw_deliveries")


def make_event_with_promised_drop(
    raw_id: int, event_type: str, event_ts: datetime, delivery_id: str
) -> dict:
    return make_delivery(
        raw_id, event_type, event_ts, delivery_id=delivery_id, promised_drop_utc=at(30)
    )


@pytest.mark.parametrize("crash", [crash_before_write, crash_after_write])
def test_streamed_facts_are_written_exactly_once_with_stable_keys(
    events, warehouse, crash
):
    with pytest.raises(StreamingQueryException), crash("fact_delivery"):
        loading.stream_star(
            events.put(make_delivery(1, hub_id="hub")), warehouse
        ).awaitTermination()
    ((hub_key,),) = collect_sorted(warehouse.read("dim_hub"), "hub_key")
    stream = events.put(
        make_delivery(2, hub_id="HÜB"), make_delivery(3), make_delivery(4, is_valid=0)
    )
    loading.stream_star(stream, warehouse).awaitTermination()
    assert collect_sorted(warehouse.read("dim_hub"), "hub_key", "hub_id") == [
        (hub_key, "hub")
    ]
    facts = collect_sorted(warehouse.read("fact_delivery"), "fact_id", "hub_key")
    assert facts == [(1, hub_key), (2, hub_key), (3, None)]


@pytest.mark.parametrize("crash", [crash_before_write, crash_after_write])
def test_state_counts_replayed_batch_once_and_keeps_latest_event(
    spark, events, tmp_path, crash
):
    live_table = live_tables.DELIVERY_STATE
    root = str(tmp_path)
    events.put(make_delivery(1, "drop", at(9), delivery_id="D"))
    with pytest.raises(StreamingQueryException), crash(live_table.name):
        live_table.start(events.stream, root).awaitTermination()
    late_event = make_delivery(2, "assign", at(0), delivery_id="D", hub_id="H")
    live_table.start(events.put(late_event), root).awaitTermination()
    state_df = live_table.under(spark, root).read()
    assert collect_sorted(state_df, "last_event_type", "hub_id", "events") == [
        ("drop", None, 2)
    ]


def test_running_stream_updates_past_days(spark, events, tmp_path):
    live_table = live_tables.DAILY_HUB_KPIS
    root = str(tmp_path)
    query = live_table.start(events.stream, root, every="100 milliseconds")
    try:
        for hub_id, delay, expected in (
            ("hub", 0, ("hub", 1, 100)),
            ("HUB", 9, ("HUB", 2, 50)),
        ):
            timestamps = {"promised_drop_utc": at(), "actual_drop_utc": at(delay)}
            events.put(make_delivery(delay, hub_id=hub_id, **timestamps))
            query.processAllAvailable()
            report_df = live_table.under(spark, root).read()
            assert collect_sorted(
                report_df, "hub_id", "total_deliveries", "on_time_rate_pct"
            ) == [expected]
    finally:
        query.stop()


def test_late_event_merges_two_shifts(spark, events, tmp_path):
    live_table = live_tables.COURIER_ACTIVITY
    root = str(tmp_path)

    def ingest_and_collect_shifts(*minutes):
        stream = events.put(
            *(make_delivery(m, time=at(m), courier_id="C") for m in minutes)
        )
        live_table.start(stream, root).awaitTermination()
        shifts_df = live_tables.sessionize_shifts(live_table.under(spark, root).read())
        return collect_sorted(shifts_df, "shift_start", "shift_end", "events")

    assert ingest_and_collect_shifts(0, 119, 239) == [
        (at(0), at(119), 2),
        (at(239), at(239), 1),
    ]
    assert ingest_and_collect_shifts(120) == [(at(0), at(239), 4)]


def test_late_assignment_replaces_unmatched_order_row(spark, events, tmp_path):
    orders = StreamSourceDir(spark, tmp_path, "raw_orders")
    sink_table = dispatch.dispatch_table(spark, str(tmp_path))

    def run_and_collect_waits():
        dispatch.stream_dispatches(
            orders.stream, events.stream, sink_table
        ).awaitTermination()
        return collect_sorted(
            dispatch.dispatch_waits(sink_table), "raw_order_id", "wait_seconds"
        )

    orders.put(order(1, time=at(1)), order(3, time=at(days=50)))
    events.put(
        make_delivery(2, "assign", at(0)),
        make_delivery(8, "assign", at(61.01), order_id="O1"),
    )
    assert run_and_collect_waits() == [(1, None), (3, None)]
    orders.put(order(2, time=at(0)))
    events.put(make_delivery(1, "assign", at(61)))
    assert run_and_collect_waits() == [(1, 3600), (2, 0), (3, None)]


def test_alerts_fire_as_event_time_advances_and_retract_on_timely_drop(
    spark, events, tmp_path
):
    overdue = OverdueAlerts.under(spark, str(tmp_path))

    def ingest_and_collect_alerts(*rows):
        overdue.start(events.put(*rows)).awaitTermination()
        return collect_sorted(
            overdue.current(), "delivery_id", "alert_state", "overdue_minutes"
        )

    assignments = [
        make_event_with_promised_drop(1, "assign", at(), "A"),
        make_event_with_promised_drop(2, "assign", at(), "B"),
    ]
    assert ingest_and_collect_alerts(*assignments, make_delivery(3, time=at(60))) == []
    assert ingest_and_collect_alerts(make_delivery(4, time=at(70))) == [
        ("A", "open", 10),
        ("B", "open", 10),
    ]
    drops = [
        make_event_with_promised_drop(5, "drop", at(60), "A"),
        make_event_with_promised_drop(6, "drop", at(65.9), "B"),
    ]
    assert ingest_and_collect_alerts(*drops) == [("B", "dropped_late", 5)]
    assert overdue.pending.read().count() == 0


@pytest.mark.parametrize(
    "failing", ["overdue_alerts", "overdue_pending", "overdue_clock"]
)
def test_crash_recovery_preserves_alerts(spark, events, tmp_path, failing):
    overdue = OverdueAlerts.under(spark, str(tmp_path))
    overdue.start(
        events.put(make_event_with_promised_drop(1, "assign", at(), "A"))
    ).awaitTermination()
    with pytest.raises(StreamingQueryException), crash_after_write(failing):
        overdue.start(events.put(make_delivery(2, time=at(70)))).awaitTermination()
    overdue.start(events.put(make_delivery(3, time=at(80)))).awaitTermination()
    assert collect_sorted(overdue.current(), "delivery_id", "overdue_minutes") == [
        ("A", 20)
    ]


def test_interrupted_replay_resumes_from_checkpoint(spark, awkward_dir, tmp_path):
    job = jobs.stream_hub_windows
    with pytest.raises(StreamingQueryException), crash_after_write("hub_windows"):
        job(spark, awkward_dir, str(tmp_path))
    _, expected = run_sql(awkward_dir, load_plain_sql(job))
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)).collect(), expected)
    assert len(live_tables.HUB_WINDOWS.under(spark, str(tmp_path)).commits()) == 3


@pytest.mark.parametrize(
    "job",
    [jobs.stream_overdue_deliveries, jobs.stream_dispatch_wait, jobs.stream_fact_load],
)
def test_replay_ingests_files_added_since_previous_run(
    spark, awkward_dir, tmp_path, job
):
    log_tables = "raw_orders", "raw_deliveries"
    input_tables = {
        name: pq.read_table(input_path(awkward_dir, name)) for name in INPUT_TABLES
    }
    for num_files in (1, 2, 4):
        for name, arrow_table in input_tables.items():
            table_dir = Path(input_path(str(tmp_path), name))
            table_dir.mkdir(exist_ok=True)
            num_shards = 4 if name in log_tables else 1
            for shard in range(
                len(list(table_dir.iterdir())), min(num_files, num_shards)
            ):
                pq.write_table(
                    arrow_table[shard::num_shards], table_dir / f"{shard}.parquet"
                )
        columns, expected = run_sql(str(tmp_path), load_plain_sql(job))
        result_df = job(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(result_df.select(columns).collect(), expected)


def test_ingests_all_messages_added_to_rewritten_feed_file(spark, tmp_path):
    for count in (6, 12, 12):
        messages = [make_message(number, order(number)) for number in range(count)]
        input_dir = write_inputs(tmp_path / "in", order_feed=messages)
        ingested_df = jobs.stream_ingest_orders(spark, input_dir, str(tmp_path / "out"))
        assert collect_sorted(ingested_df, "message_no", "raw_order_id") == [
            (n, n + 1) for n in range(count)
        ]


def test_stream_compacts_commits_and_skips_replayed_batch(
    spark, events, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER_COMMITS", 3)
    live_table = live_tables.DELIVERY_STATE
    root = str(tmp_path)
    for raw_id in range(5):
        live_table.start(
            events.put(make_delivery(raw_id, delivery_id="D")), root
        ).awaitTermination()
        assert len(live_table.under(spark, root).current_commits()) < 3
    # Delete the last batch's checkpoint commit file so that Spark replays the batch.
    for commit_file in tmp_path.glob("*/_checkpoint/commits/*4*"):
        commit_file.unlink()
    live_table.start(events.stream, root).awaitTermination()
    assert collect_sorted(live_table.under(spark, root).read(), "events") == [(5,)]
    assert len(live_table.under(spark, root).current_commits()) == 1


def test_hot_order_key_spans_state_partitions_and_keeps_all_matches(
    spark, events, tmp_path
):
    orders = StreamSourceDir(spark, tmp_path, "raw_orders").put(
        *(order(n, order_id="O") for n in range(30))
    )
    assignments = events.put(
        *(make_delivery(n, "assign", at(n), order_id="O") for n in range(30))
    )
    sink_table = dispatch.dispatch_table(spark, str(tmp_path))
    dispatch.stream_dispatches(orders, assignments, sink_table).awaitTermination()
    pairs = collect_sorted(
        dispatch.dispatch_waits(sink_table), "raw_order_id", "raw_delivery_id"
    )
    assert pairs == list(product(range(30), repeat=2))
    matched_df = sink_table.read().filter("raw_delivery_id IS NOT NULL")
    assert matched_df.selectExpr("input_file_name()").distinct().count() > 1


def test_starting_stream_preserves_session_settings(spark, events, tmp_path):
    conf_before = spark.conf.getAll
    live_tables.HUB_WINDOWS.start(events.stream, str(tmp_path)).awaitTermination()
    assert spark.conf.getAll == conf_before
