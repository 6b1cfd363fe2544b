"""Predict the probability of a late delivery from features available at dispatch time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.columns import to_flag
from dropmart.functions.events import is_event_type
from dropmart.functions.measures import has_drop_times, is_late
from dropmart.functions.times import minutes_between
from dropmart.models.effects import EffectsModel
from dropmart.models.features import (
    impute_and_clamp,
    time_of_day_features,
    trip_km,
    missing_indicator,
)
from dropmart.operators.joins import join_summary
from dropmart.reports.orders import placed_orders

# A promised drop time more than this far past the customer's original ETA indicates a reattempt.
_RESCHEDULED_AFTER_MINUTES = 5


def get_completed_drops(deliveries_df: DataFrame) -> DataFrame:
    """Return drops with a known outcome, with the ``is_late`` label and dispatch-time columns."""
    return deliveries_df.filter(is_event_type("drop") & has_drop_times()).select(
        "raw_delivery_id",
        "order_id",
        "hub_id",
        "courier_id",
        "distance_km",
        "promised_drop_utc",
        is_late().alias("is_late"),
    )


def fit_late_risk(drops_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Fit a logistic model on completed drops and their orders, and return its weights."""
    model, features_df = _with_features(drops_df, orders_df)
    return model.fit(features_df)


def score_late_risk(
    weights: DataFrame, dispatches_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Add ``late_probability`` to deliveries that have a promised time."""
    model, features_df = _with_features(dispatches_df, orders_df)
    scored_df = model.predict(weights, features_df, "late_probability")
    return scored_df.select(*dispatches_df.columns, "late_probability")


def _with_features(
    dispatches_df: DataFrame, orders_df: DataFrame
) -> tuple[EffectsModel, DataFrame]:
    """Return the model and its features. Lateness depends mostly on distance relative to the ETA."""
    km, eta = F.col("km"), F.col("eta")
    postponed_minutes = minutes_between("placed_at", "promised_drop_utc") - eta
    features = {
        "log_km": F.log(km),
        "log_eta": F.log(eta),
        "km_per_minute": F.least(km / eta, F.lit(1.0)),
        "per_minute": 1 / eta,
        "km_unknown": missing_indicator("distance_km"),
        "eta_unknown": missing_indicator("promised_eta_min"),
        "rescheduled": to_flag(postponed_minutes > _RESCHEDULED_AFTER_MINUTES),
        **time_of_day_features("promised_drop_utc"),
    }
    features_df = (
        join_summary(
            dispatches_df,
            placed_orders(orders_df, "promised_eta_min"),
            ["order_id"],
            "left",
        )
        .withColumn("km", trip_km())
        .withColumn(
            "eta",
            impute_and_clamp("promised_eta_min", low=10.0, typical=35.0, high=180.0),
        )
        .withColumns(features)
    )
    return (
        EffectsModel(list(features), "is_late", is_logistic=True, damping=2.0),
        features_df,
    )
