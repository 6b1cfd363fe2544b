"""Forecast each hub's daily delivery volume.

A single hub is too noisy to estimate weekly seasonality, so it is pooled across all hubs. A hub's
level is its recent volume relative to that seasonality, with older days exponentially
down-weighted and the days before the hub opened excluded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.functions.dates import day_of, day_of_week
from dropmart.functions.times import DAY
from dropmart.sources.folders import materialize

_HALF_LIFE_DAYS = 21

# Average over at least a week, since a hub first seen yesterday is most likely a misspelled id.
_MIN_HISTORY = 7 * DAY


def daily_volumes(deliveries_df: DataFrame) -> DataFrame:
    """Count distinct deliveries by hub and promised drop date (UTC)."""
    return (
        deliveries_df.filter("hub_id IS NOT NULL AND promised_drop_utc IS NOT NULL")
        .groupBy("hub_id", day_of("promised_drop_utc").alias("full_date"))
        .agg(F.count_distinct("delivery_id").alias("volume"))
    )


def forecast_volumes(history_df: DataFrame, start: date, days: int) -> DataFrame:
    """Return daily ``forecast_volume`` per hub from ``start``. ``history_df`` must end before then."""
    age = F.datediff(F.lit(start), "full_date")
    volumes_df = history_df.groupBy(
        "hub_id", day_of_week("full_date").alias("weekday")
    ).agg(F.sum(_decay_weight(age) * F.col("volume")).alias("volume"))
    open_date = F.least(F.min("full_date"), F.lit(start - _MIN_HISTORY))
    hubs_df = history_df.groupBy("hub_id").agg(open_date.alias("opened"))
    # A weekday's weights, including zero-volume days, form a geometric series from its latest date.
    weeks = F.floor(F.datediff("full_date", "opened") / 7) + 1
    weekdays_df = (
        _expand_date_range(hubs_df, F.lit(start - 7 * DAY), F.lit(start - DAY))
        .withColumn(
            "exposure",
            _decay_weight(age)
            * (1 - _decay_weight(7 * weeks))
            / (1 - _decay_weight(F.lit(7))),
        )
        .join(volumes_df, ["hub_id", "weekday"], "left")
        .fillna({"volume": 0.0})
    )
    seasonality_df = weekdays_df.groupBy("weekday").agg(
        F.expr("sum(volume) / sum(exposure)").alias("usual")
    )
    levels_df = (
        weekdays_df.join(seasonality_df, "weekday")
        .groupBy("hub_id")
        .agg(
            F.expr("zeroifnull(try_divide(sum(volume), sum(exposure * usual)))").alias(
                "level"
            )
        )
    )
    return (
        _expand_date_range(levels_df, F.lit(start), F.lit(start + (days - 1) * DAY))
        .join(seasonality_df, "weekday")
        .selectExpr("hub_id", "full_date", "level * usual AS forecast_volume")
    )


def backtest_forecast(deliveries_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast from the history before ``start`` and join the actual volumes for comparison."""
    volumes_df = materialize(daily_volumes(deliveries_df))
    forecast_df = forecast_volumes(
        volumes_df.filter(F.col("full_date") < start), start, days
    )
    return forecast_df.join(volumes_df, ["hub_id", "full_date"], "left").select(
        "hub_id",
        "full_date",
        F.zeroifnull("volume").alias("actual_volume"),
        "forecast_volume",
    )


def _decay_weight(days: Column) -> Column:
    return F.pow(0.5, days / _HALF_LIFE_DAYS)


def _expand_date_range(
    hubs_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    daily_df = hubs_df.withColumn(
        "full_date", F.explode(F.sequence(start_date, end_date))
    )
    return daily_df.withColumn("weekday", day_of_week("full_date"))
