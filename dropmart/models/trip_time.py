"""Trip duration prediction from features available at pickup.

Traffic and courier speed affect duration multiplicatively, so the model predicts log minutes. The
log transform also keeps rare multi-hour outliers from dominating the fit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import earliest_event, is_event_type
from dropmart.functions.times import minutes_between
from dropmart.models.effects import EffectsModel
from dropmart.models.features import (
    impute_and_clamp,
    time_of_day_features,
    trip_km,
    missing_indicator,
)

_PICKUP_COLUMNS = ("hub_id", "courier_id", "distance_km", "promised_drop_utc")

# Cap predictions at one week, in case the model was trained on very little data.
_MAX_TRIP_MINUTES = 7 * 24 * 60.0


def get_completed_trips(deliveries: DataFrame) -> DataFrame:
    """Return each attempt's first pickup with the ``actual_minutes`` until its first drop.

    Only attempts whose first drop is after the pickup are included.
    """
    pickup = earliest_event(
        "raw_delivery_id", *_PICKUP_COLUMNS, where=is_event_type("pickup")
    )
    return (
        deliveries.filter("event_type = 'pickup' OR actual_drop_utc IS NOT NULL")
        .groupBy("delivery_id")
        .agg(pickup.alias("pickup"), F.min("actual_drop_utc").alias("dropped_at"))
        .filter("dropped_at > pickup.event_ts_utc")
        .select(
            "delivery_id",
            F.col("pickup.event_ts_utc").alias("picked_up_at"),
            *(f"pickup.{name}" for name in _PICKUP_COLUMNS),
            minutes_between("pickup.event_ts_utc", "dropped_at").alias(
                "actual_minutes"
            ),
        )
    )


def fit_trip_time(trips: DataFrame) -> DataFrame:
    """Fit the model on completed trips and return its weights."""
    model, features_df = _with_features(trips)
    return model.fit(features_df.withColumn("log_minutes", F.log("actual_minutes")))


def score_trip_time(weights: DataFrame, pickups: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to rows that have ``picked_up_at`` and the pickup columns."""
    model, features_df = _with_features(pickups)
    minutes = F.least(F.exp("log_minutes"), F.lit(_MAX_TRIP_MINUTES))
    scored = model.predict(weights, features_df, "log_minutes")
    return scored.select(*pickups.columns, minutes.alias("predicted_minutes"))


def _with_features(pickups: DataFrame) -> tuple[EffectsModel, DataFrame]:
    log_km = F.log(trip_km())
    time_left = minutes_between("picked_up_at", "promised_drop_utc")
    features = {
        "log_km": log_km,
        "log_km_squared": log_km**2,
        "log_km_cubed": log_km**3,
        "km_unknown": missing_indicator("distance_km"),
        "log_time_left": F.log(
            impute_and_clamp(time_left, low=5.0, typical=25.0, high=180.0)
        ),
        "time_left_unknown": missing_indicator(time_left),
        **time_of_day_features("picked_up_at"),
    }
    model = EffectsModel(list(features), "log_minutes", is_logistic=False, damping=5.0)
    return model, pickups.withColumns(features)
