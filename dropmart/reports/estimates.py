"""Approximate aggregates with documented error, computed from bounded-size sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.columns import grain_name
from dropmart.functions.dates import day_of, month_of
from dropmart.functions.events import is_event_type
from dropmart.functions.measures import has_drop_times, is_on_time
from dropmart.functions.numbers import percent
from dropmart.functions.payloads import string_or_null, get_json_field, order_items
from dropmart.functions.times import SECOND, elapsed

# Limits a quantile's rank error to 1/1,000 of the group size.
_QUANTILE_ACCURACY = 1_000

# 2^14 registers take about 8 KB at most and have a standard error of 0.8%.
_DISTINCT_REGISTERS_LOG2 = 14

# This many counters keep the frequency error below 0.04% of all order lines.
_SKU_COUNTERS = 10_000
_SKU_ERROR = 0.0004


def approx_delay_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delay in seconds per promised date and overall (null date)."""
    percentiles = (50, 90, 99)
    delays = deliveries.filter(has_drop_times()).select(
        day_of("promised_drop_utc").alias("full_date"),
        elapsed("promised_drop_utc", "actual_drop_utc", SECOND).alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return delays.rollup("full_date").agg(
        F.count("*").alias("events"),
        *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
    )


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Count ``events`` and build a HyperLogLog ``sketch`` of customers per store and month."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _DISTINCT_REGISTERS_LOG2)
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("store_id", month_of("event_ts_utc").alias("month_start"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers at every grain of the store and month cube."""
    return (
        sketches.cube("store_id", "month_start")
        .agg(
            grain_name(store="store_id", month="month_start").alias("grain"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("grain", "store_id", "month_start", "events", "customers")
    )


def frequent_skus(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all SKUs with at least ``min_share`` of order lines; some just below may be included."""
    if min_share <= 2 * _SKU_ERROR:
        raise ValueError(
            f"min_share must be above {2 * _SKU_ERROR}, twice the counting error"
        )
    threshold = min_share - _SKU_ERROR
    skus = (
        orders.filter(is_event_type("create"))
        .select(F.explode(order_items("payload_json")).alias("item"))
        .select(string_or_null(get_json_field("item", "sku")).alias("sku"))
        .filter("sku IS NOT NULL")
    )
    max_candidates = int(1 / (threshold - _SKU_ERROR))
    top_skus = F.call_function(
        "approx_top_k", F.col("sku"), F.lit(max_candidates), F.lit(_SKU_COUNTERS)
    )
    return (
        skus.agg(top_skus.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top").alias("sku", "est_lines"), "total_lines")
        .filter(F.col("est_lines") >= F.col("total_lines") * threshold)
    )


def sampled_hub_rates(sample: DataFrame) -> DataFrame:
    """Estimate each hub's on-time rate from a sample stratified by hub."""
    return sample.groupBy("hub_id", F.col("group_rows").alias("events")).agg(
        F.count("*").alias("sampled"),
        percent(F.sum(is_on_time()), F.count("*")).alias("est_on_time_pct"),
    )
