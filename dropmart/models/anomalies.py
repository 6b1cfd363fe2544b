"""Detect anomalies in each hub's daily volume, delay and cost.

Daily delay and cost are medians, so one mistyped drop does not trigger an anomaly. Baselines and
spreads are medians across days, which makes them robust to outliers. All window functions run over
a hub's daily aggregates, never over its raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.dates import day_of, day_of_week
from dropmart.functions.events import is_event_type
from dropmart.functions.ids import normalize_id
from dropmart.functions.measures import total_cost
from dropmart.functions.times import minutes_between, to_local
from dropmart.sources.folders import materialize

# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Daily medians are approximate, with a relative rank error of at most 1/200.
_MEDIAN_ACCURACY = 200

_BASELINE_RADIUS_WEEKS = 5

# Weight of the pooled all-hub estimate, as a pseudo-count of a hub's own days or drops.
_POOLED_WEIGHT = 3

# Per measure: the minimum spread, the column holding the median's sample size, and the reason codes
# for low and high anomalies.
_MEASURES = {
    "volume": (1.0, None, "volume_drop", "volume_surge"),
    "delay": (1.0, "delays", "unusually_early", "unusually_late"),
    "cost": (0.05, "bills", "unusually_cheap", "unusually_costly"),
}


def hub_day_anomalies(deliveries_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return metrics, baselines and anomaly scores for each hub and day.

    Scores are z-scores, and a day is an anomaly if any exceeds ``threshold`` in absolute value. A
    hub with little history is scored mostly against estimates pooled across all hubs. A score is
    null only if the metric is missing for that day. Days without drops are included to detect
    outages, but are excluded from spread estimates. A drop timestamped after its ingestion
    indicates clock skew; such a date beyond the observed period is flagged as ``future_date`` and
    affects no score. Hub id matching ignores case and accents.
    """
    hub_window = Window.partitionBy("hub_id")
    weekday_window = (
        Window.partitionBy("hub_id", day_of_week("full_date"))
        .orderBy("full_date")
        .rowsBetween(-_BASELINE_RADIUS_WEEKS, _BASELINE_RADIUS_WEEKS)
    )
    active_days_df = materialize(_aggregate_hub_days(deliveries_df))
    last_day = F.lit(
        active_days_df.filter("is_witnessed").agg(F.max("full_date")).first()[0]
    ).cast("date")
    is_observed = (F.col("full_date") <= last_day).eqNullSafe(True)
    observed_df = active_days_df.filter(is_observed)

    def shrink_median(df: DataFrame, value: Column, sample_size: Column) -> Column:
        """Shrink the hub's median toward the pooled median, more strongly for smaller samples."""
        pooled_median = df.agg(F.percentile_approx(value, 0.5)).scalar()
        hub_weight = sample_size.over(hub_window) / (
            sample_size.over(hub_window) + _POOLED_WEIGHT
        )
        return (
            hub_weight * F.median(value).over(hub_window)
            + (1 - hub_weight) * pooled_median
        )

    daily_df = _fill_missing_days(observed_df, last_day).withColumns(
        {
            "usual_drops": F.percentile("drops", 0.5).over(weekday_window),
            "usual_delay": shrink_median(
                observed_df, F.col("median_delay"), F.sum("delays")
            ),
            "usual_cost": F.median("median_cost").over(hub_window),
        }
    )
    # Scale each residual so that its variance is the same on low- and high-volume days.
    residuals = {
        "volume_gap": F.expr("2 * (sqrt(drops + 0.375) - sqrt(usual_drops + 0.375))"),
        "delay_gap": F.expr("(median_delay - usual_delay) * sqrt(delays)"),
        "cost_gap": F.expr("ln(median_cost / usual_cost) * sqrt(bills)"),
    }
    daily_df = materialize(daily_df.withColumns(residuals))
    scores, reason_exprs = {}, []
    for measure, (min_spread, count_col, low_reason, high_reason) in _MEASURES.items():
        residual = F.col(f"{measure}_gap")
        score = F.col(f"{measure}_score")
        deviation = F.when(F.col("drops") > 0, F.abs(residual))
        spread = shrink_median(daily_df, deviation, F.count(deviation)) * _MAD_TO_SIGMA
        raw_score = residual / F.greatest(spread, F.lit(min_spread))
        scores[f"{measure}_score"] = (
            _t_to_z_score(raw_score, count_col) if count_col else raw_score
        )
        reason_exprs.append(
            F.when(score < -threshold, low_reason).when(score > threshold, high_reason)
        )
    reasons = F.nullif(F.concat_ws(",", *reason_exprs), F.lit(""))
    future_dated_df = active_days_df.filter(~is_observed).withColumn(
        "reasons", F.lit("future_date")
    )
    scored_df = daily_df.withColumns(scores).withColumn("reasons", reasons)
    return scored_df.unionByName(future_dated_df, allowMissingColumns=True).select(
        "hub_id",
        "full_date",
        *("drops", "usual_drops", "volume_score"),
        *("median_delay", "usual_delay", "delay_score"),
        *("median_cost", "usual_cost", "cost_score"),
        F.isnotnull("reasons").alias("is_anomaly"),
        "reasons",
    )


def _t_to_z_score(t_score: Column, count_col: str) -> Column:
    """Convert a Student's t-like score to a z-score, as small-sample medians are heavy-tailed."""
    degrees_of_freedom = F.pow(count_col, 2)
    return F.signum(t_score) * F.sqrt(
        degrees_of_freedom * F.log1p(t_score * t_score / degrees_of_freedom)
    )


def _aggregate_hub_days(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate drop count, median delay and median cost by hub and drop event date."""
    drops_df = deliveries_df.filter(
        is_event_type("drop") & F.col("hub_id").isNotNull()
    ).select(
        "hub_id",
        day_of("event_ts_utc").alias("full_date"),
        (to_local("event_ts_utc") <= F.col("ingest_ts_ist")).alias("is_witnessed"),
        minutes_between("promised_drop_utc", "actual_drop_utc").alias("delay"),
        F.when(total_cost() > 0, total_cost().cast("double")).alias("cost"),
    )
    daily_df = drops_df.groupBy(
        normalize_id("hub_id").alias("_match"), "full_date"
    ).agg(
        F.min("hub_id").alias("hub_id"),
        F.bool_or("is_witnessed").alias("is_witnessed"),
        F.count("*").alias("drops"),
        F.count("delay").alias("delays"),
        F.count("cost").alias("bills"),
        F.percentile_approx("delay", 0.5, _MEDIAN_ACCURACY).alias("median_delay"),
        F.percentile_approx("cost", 0.5, _MEDIAN_ACCURACY).alias("median_cost"),
    )
    return daily_df.withColumn(
        "hub_id", F.min("hub_id").over(Window.partitionBy("_match"))
    )


def _fill_missing_days(active_days_df: DataFrame, last_day: Column) -> DataFrame:
    """Add the days without drops, from each hub's first day to the end of the observed period."""
    return (
        active_days_df.groupBy("hub_id")
        .agg(F.min("full_date").alias("first_day"))
        .select(
            "hub_id", F.explode(F.sequence("first_day", last_day)).alias("full_date")
        )
        .join(active_days_df, ["hub_id", "full_date"], "left")
        .fillna({"drops": 0})
    )
