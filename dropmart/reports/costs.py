"""Delivery cost reports, using each attempt's latest cost event without currency conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import latest_event
from dropmart.functions.measures import has_cost, total_cost
from dropmart.functions.numbers import percent, safe_divide
from dropmart.operators.joins import join_summary
from dropmart.operators.quantiles import exact_quantiles
from dropmart.sources.folders import materialize

_MEDIUM_FROM_KM = 3
_LONG_FROM_KM = 8


def cost_per_km(deliveries: DataFrame) -> DataFrame:
    """Compute cost per kilometre and fuel surcharge share by hub, currency and distance band."""
    distance_km = F.col("distance_km")
    distance_band = (
        F.when(distance_km < _MEDIUM_FROM_KM, "short")
        .when(distance_km < _LONG_FROM_KM, "medium")
        .otherwise("long")
    )
    band_totals = (
        _get_latest_costs(deliveries, "distance_km", "fuel_surcharge")
        .filter(distance_km > 0)
        .groupBy("hub_id", "currency", distance_band.alias("band"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(distance_km.cast("decimal(15,3)")).alias("total_km"),
            F.sum("total_cost").alias("total_cost"),
            F.zeroifnull(F.sum("fuel_surcharge")).alias("fuel"),
        )
    )
    return band_totals.withColumns(
        {
            "cost_per_km": safe_divide("total_cost", "total_km", precision=25),
            "fuel_pct": percent("fuel", "total_cost", precision=25),
        }
    ).drop("fuel")


def cost_outliers(deliveries: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find costs more than ``iqr_multiplier`` IQRs outside [Q1, Q3] for their hub and currency."""
    group_cols = ["hub_id", "currency"]
    latest_costs = materialize(_get_latest_costs(deliveries))
    quartiles = exact_quantiles(
        latest_costs, group_cols, "total_cost", {"q1": 25, "q3": 75}
    )
    cost = F.col("total_cost")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return (
        join_summary(latest_costs, materialize(quartiles), group_cols)
        .filter(F.greatest(cost - q3, q1 - cost) > (q3 - q1) * iqr_multiplier)
        .select("delivery_id", *group_cols, cost, q1, q3)
    )


def _get_latest_costs(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return hub, currency, total cost and ``extra_cols`` of each delivery's latest cost event."""
    columns = ["hub_id", "currency", "total_cost", *extra_cols]
    return (
        deliveries.filter(has_cost())
        .withColumn("total_cost", total_cost())
        .groupBy("delivery_id")
        .agg(latest_event("raw_delivery_id", *columns).alias("bill"))
        .select("delivery_id", *(f"bill.{name}" for name in columns))
    )
