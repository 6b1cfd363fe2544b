"""Test how subsequent jobs read and update an existing warehouse."""

import pytest

from dropmart.plans import jobs, stored
from dropmart.quality.jobs import flag_delivery_events
from dropmart.reports import jobs as reports
from tests.rows import (
    at,
    make_delivery,
    make_member,
    make_message,
    order,
    table,
    collect_sorted,
    write_inputs,
)


def make_timed_delivery(raw_id, **overrides):
    timestamps = {"promised_drop_utc": at(), "actual_drop_utc": at(raw_id)}
    return make_delivery(
        raw_id, **{"hub_id": "H", "courier_id": "C", **timestamps, **overrides}
    )


def commits(warehouse_dir):
    return set(warehouse_dir.glob("*/commit=*"))


@pytest.fixture
def source(tmp_path):
    return write_inputs(
        tmp_path / "in",
        raw_orders=[order(1)],
        raw_deliveries=[
            make_timed_delivery(1),
            make_timed_delivery(2, is_valid=0, hub_id="N"),
            make_timed_delivery(3, base_cost=-1),
        ],
        order_feed=[make_message(1, order(2))],
        delivery_feed=[make_message(1, make_timed_delivery(4))],
    )


def test_downstream_jobs_include_ingested_events(spark, source, tmp_path):
    warehouse_dir = str(tmp_path)
    jobs.build_warehouse(spark, source, warehouse_dir)
    assert jobs.land_and_load(spark, source, warehouse_dir).first().fact_rows == 3

    assert reports.kpi_overall(spark, warehouse_dir).first().total_deliveries == 3
    assert reports.recent_arrivals(spark, warehouse_dir).count() == 6
    commits_before = commits(tmp_path)
    for name in set(stored.REPORTS) - {"kpi_summary", "reconcile_counts"}:
        expected_df = getattr(reports, name)(spark, warehouse_dir)
        assert collect_sorted(
            stored.report_warehouse(spark, warehouse_dir, report=name)
        ) == collect_sorted(expected_df)
    assert commits(tmp_path) == commits_before

    assert jobs.stage_orders(spark, source, warehouse_dir).count() == 2
    assert jobs.stage_deliveries(spark, source, warehouse_dir).count() == 3
    assert jobs.archive_raw_by_day(spark, source, warehouse_dir).first().row_count == 4
    assert (
        jobs.export_views_csv(spark, source, warehouse_dir).first().total_deliveries
        == 3
    )


def test_reporting_requires_loaded_warehouse_and_valid_report_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stored.report_warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="choose one of"):
        stored.report_warehouse(spark, str(tmp_path), report="unknown")


def test_merge_prefers_existing_then_most_frequent_then_min_id_and_is_idempotent(
    spark, tmp_path
):
    ids = [("h ", "c"), ("h ", "C "), ("H", "C "), (None, " d"), ("g", "d")]
    events = [
        make_timed_delivery(n, hub_id=hub, courier_id=courier)
        for n, (hub, courier) in enumerate(ids)
    ]
    input_dir = write_inputs(
        tmp_path / "in", raw_deliveries=events, dim_hub=[make_member("hub", 5, "H")]
    )
    merged_rows = collect_sorted(
        jobs.merge_duplicate_members(spark, input_dir, str(tmp_path))
    )
    assert merged_rows == [
        ("courier", " d", " d", 1, 1, 2),
        ("courier", "C ", "C ", 1, 2, 3),
        ("courier", "c", "C ", 0, 1, 0),
        ("courier", "d", " d", 0, 1, 0),
        ("hub", "H", "H", 1, 1, 3),
        ("hub", "g", "g", 1, 1, 1),
        ("hub", "h ", "H", 0, 2, 0),
    ]
    commits_before = commits(tmp_path)
    rerun_rows = collect_sorted(
        jobs.merge_duplicate_members(spark, input_dir, str(tmp_path))
    )
    assert rerun_rows == [(*row[:4], row[5], row[5]) for row in merged_rows]
    assert commits(tmp_path) == commits_before
