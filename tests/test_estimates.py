"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from dropmart.plain_sql import load_plain_sql
from dropmart.reports import jobs
from tests.comparing import run_sql
from tests.rows import collect_sorted, values


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT promised_drop_utc::DATE AS day,
            list_sort(list(date_sub('second', promised_drop_utc, actual_drop_utc)))
        FROM raw_deliveries
        WHERE is_valid = 1 AND promised_drop_utc IS NOT NULL AND actual_drop_utc IS NOT NULL
        GROUP BY ROLLUP (day)
        HAVING count(*) > 0
    """
    delays = dict(run_sql(data_dir, query)[1])
    rows = collect_sorted(jobs.approx_delay_quantiles(spark, data_dir))
    assert Counter(row[0] for row in rows) == Counter(delays.keys())
    for day, event_count, *estimates in rows:
        assert event_count == len(delays[day]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(delays[day], estimate) / event_count <= quantile + 0.005
            assert bisect_right(delays[day], estimate) / event_count >= quantile - 0.005


def test_distinct_customer_count_error_is_within_five_percent(spark, data_dir):
    query = """
        SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month_start) + 1],
            store_id, month_start, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', event_ts_utc)::DATE AS month_start FROM raw_orders)
        WHERE is_valid = 1 AND customer_id IS NOT NULL
        GROUP BY CUBE (store_id, month_start)
        HAVING count(*) > 0
    """
    exact_counts = {row[:4]: row[4] for row in run_sql(data_dir, query)[1]}
    rows = collect_sorted(jobs.approx_distinct_customers(spark, data_dir))
    assert len(rows) == len(exact_counts)
    assert {row[:4]: row[4] for row in rows} == pytest.approx(exact_counts, rel=0.05)


def test_frequent_skus_include_all_heavy_hitters_and_exclude_rare_skus(spark, data_dir):
    query = "SELECT payload_json FROM raw_orders WHERE is_valid = 1 AND event_type = 'create'"
    payloads = [json.loads(text) for (text,) in run_sql(data_dir, query)[1]]
    sku_counts = Counter(
        item["sku"]
        for payload in payloads
        if isinstance(payload, dict) and isinstance(payload.get("items"), list)
        for item in payload["items"]
        if isinstance(item, dict) and isinstance(item.get("sku"), str)
    )
    rows = collect_sorted(jobs.approx_frequent_skus(spark, data_dir))
    assert {
        sku for sku in sku_counts if sku_counts[sku] >= 0.005 * sku_counts.total()
    } <= {row[0] for row in rows}
    for sku, estimate, total in rows:
        assert total == sku_counts.total()
        assert (
            sku_counts[sku] >= 0.004 * total
            and abs(estimate - sku_counts[sku]) <= 0.001 * total
        )


def test_sampled_rates_are_within_tolerance_and_exact_for_small_hubs(
    spark, data_dir, tmp_path
):
    query = """
        SELECT hub_id, count(*),
            100 * avg(coalesce(actual_drop_utc <= promised_drop_utc, false)::INT)
        FROM raw_deliveries
        WHERE is_valid = 1
        GROUP BY hub_id
    """
    exact_metrics = {hub: metrics for hub, *metrics in run_sql(data_dir, query)[1]}
    rows = collect_sorted(jobs.sampled_hub_rates(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(exact_metrics)
    for hub, event_count, sample_size, rate in rows:
        assert (event_count, sample_size) == (
            exact_metrics[hub][0],
            min(event_count, 500),
        )
        assert float(rate) == pytest.approx(
            exact_metrics[hub][1], abs=11 if event_count > 500 else 0.00501
        )
    sample_df = spark.read.parquet(str(tmp_path / "hub_audit_sample"))
    assert len(set(values(sample_df, "raw_delivery_id"))) == sum(row[2] for row in rows)


def test_order_sample_and_metrics_preview_are_subsets_of_source(spark, data_dir):
    for job, query, sample_size in (
        (jobs.sample_orders, "SELECT order_id FROM raw_orders", 5),
        (jobs.preview_metrics, load_plain_sql(jobs.delivery_metrics), 10),
    ):
        population = Counter(run_sql(data_dir, query)[1])
        sample = Counter(collect_sorted(job(spark, data_dir)))
        assert sample <= population and sample.total() == min(
            sample_size, population.total()
        )
