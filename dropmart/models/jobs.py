"""Entry points that fit a model on the tables in ``data_dir`` and return its results.

Predictive models are trained on data before ``cutoff`` and evaluated on data from ``cutoff`` onward.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.functions.times import time_literal
from dropmart.models import (
    anomalies,
    forecast,
    late_risk,
    ratings,
    segments,
    tariffs,
    trip_time,
)
from dropmart.models.effects import model_table
from dropmart.sources.folders import materialize, resolve_output_folder
from dropmart.sources.inputs import read_valid


def late_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Train and save the late-risk model, then score the drops due from ``cutoff`` onward."""
    orders_df = read_valid(spark, data_dir, "raw_orders")
    drops_df = late_risk.get_completed_drops(
        read_valid(spark, data_dir, "raw_deliveries")
    )
    is_training = F.col("promised_drop_utc") < time_literal(cutoff)
    table = model_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/late_risk_model"
    )
    weights = table.replace(
        late_risk.fit_late_risk(drops_df.filter(is_training), orders_df)
    )
    scored_df = late_risk.score_late_risk(
        weights, drops_df.filter(~is_training), orders_df
    )
    return scored_df.select("raw_delivery_id", "is_late", "late_probability")


def trip_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 2, 1),
) -> DataFrame:
    """Train and save the trip-time model, then score the trips picked up from ``cutoff`` onward."""
    trips_df = materialize(
        trip_time.get_completed_trips(read_valid(spark, data_dir, "raw_deliveries"))
    )
    is_training = F.col("picked_up_at") < time_literal(cutoff)
    table = model_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/trip_time_model"
    )
    weights = table.replace(trip_time.fit_trip_time(trips_df.filter(is_training)))
    scored_df = trip_time.score_trip_time(weights, trips_df.filter(~is_training))
    return scored_df.select("delivery_id", "actual_minutes", "predicted_minutes")


def hub_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 2, 15),
    days: int = 14,
) -> DataFrame:
    """Backtest each hub's daily delivery forecast against the actual volumes."""
    return forecast.backtest_forecast(
        read_valid(spark, data_dir, "raw_deliveries"), cutoff, days
    )


def hub_tariff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hub's fixed fee and rate per kilometre."""
    return tariffs.hub_tariffs(read_valid(spark, data_dir, "raw_deliveries"))


def adjusted_on_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate courier on-time rates adjusted for hub effects, and vice versa."""
    return ratings.adjusted_on_time_rates(read_valid(spark, data_dir, "raw_deliveries"))


def courier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster couriers into four segments by volume, punctuality and trip profile."""
    return segments.courier_segments(read_valid(spark, data_dir, "raw_deliveries"))


def hub_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hub's daily metrics against its baseline, and flag outages, surges and delays."""
    return anomalies.hub_day_anomalies(read_valid(spark, data_dir, "raw_deliveries"))
