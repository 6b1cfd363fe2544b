"""Tests for query plan properties that determine job performance on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from dropmart.operators.dedupe import first_per_key
from dropmart.operators.joins import join_summary
from dropmart.operators.members import COURIER, find_new_ids, with_surrogate_key
from dropmart.quality import jobs as quality
from dropmart.reports import jobs as reports
from dropmart.session import session_settings
from dropmart.sources.inputs import read_tables
from tests.comparing import executed_plan
from tests.rows import values

# Lower Spark's thresholds so that a few megabytes count as large and skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture
def skewed(spark):
    courier_id_expr = "if(id % 3 = 0, 'pool', string(id % 5000)) AS courier_id"
    return spark.range(0, 150_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", courier_id_expr
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        summary_df = skewed.groupBy("courier_id").agg(F.max("value").alias("highest"))
        joined_df = join_summary(skewed, summary_df, ["courier_id"]).filter(
            "value < highest"
        )
        assert "skew=true" in executed_plan(joined_df.groupBy("courier_id").count())


def test_skew_join_applies_when_dimension_is_too_large_to_broadcast(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        dim_df = spark.range(5000).selectExpr(
            "id AS courier_key", "string(id) AS courier_id"
        )
        plan = executed_plan(with_surrogate_key(skewed, dim_df, COURIER))
        assert "skew=true" in plan and "Broadcast" not in plan


def test_duplicates_are_dropped_before_shuffle(skewed):
    plan = executed_plan(first_per_key(skewed, ["courier_id"], "value"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_find_new_ids_avoids_sort_aggregate(spark, sample_dir):
    events_df, dim_df = read_tables(spark, sample_dir, "raw_deliveries", "dim_courier")
    assert "SortAggregate" not in executed_plan(
        find_new_ids(events_df, dim_df, COURIER)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.kpi_by_hub,
        reports.kpi_daily_by_hub,
        reports.kpi_rolling_week,
        reports.hub_peak_load,
        reports.delay_percentiles,
        reports.order_state_at_event,
        reports.order_fulfilment,
    ],
)
def test_reports_push_down_filter_and_prune_payload_column(spark, sample_dir, job):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = executed_plan(job(spark, sample_dir))
    scans = [
        line
        for line in plan.splitlines()
        if re.search(r"FileScan.*/raw_\w+\.parquet", line)
    ]
    assert scans
    assert all(
        "EqualTo(is_valid,1)" in scan and "payload_json" not in scan for scan in scans
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (reports.order_item_lines, 1),
        (reports.approx_frequent_skus, 1),
        (quality.pack_order_payloads, 1),
        (quality.payload_audit, 1),
        (quality.payload_field_drift, 1),
        (quality.feed_violations, 2),
    ],
)
def test_each_payload_is_parsed_once(spark, awkward_dir, job, tables):
    assert (
        len(re.findall("parseJson|from_json", executed_plan(job(spark, awkward_dir))))
        == tables
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (reports.kpi_by_hub, "on_time_rate_pct", True),
        (reports.top_couriers, "on_time_rate_pct", True),
        (reports.kpi_by_courier, "on_time_rate_pct", True),
        (reports.kpi_daily, "full_date", False),
        (reports.kpi_daily_by_hub, "full_date", False),
        (reports.recent_raw, "ingest_ts_ist", True),
        (reports.latest_orders, "raw_order_id", True),
        (reports.latest_deliveries, "raw_delivery_id", True),
    ],
)
def test_reports_have_expected_sort_order(spark, sample_dir, job, column, descending):
    actual = values(job(spark, sample_dir), column)
    assert actual == sorted(actual, reverse=descending)
