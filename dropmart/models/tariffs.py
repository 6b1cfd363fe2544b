"""Hub tariffs estimated from billed delivery costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import latest_event


def hub_tariffs(deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares regression of base cost on distance for each hub and currency.

    Each attempt counts once, using its latest event with both a cost and a distance. The
    coefficients are null unless the group has at least two distinct distances.
    """
    latest_bill = latest_event(
        "raw_delivery_id", "hub_id", "currency", "base_cost", "distance_km"
    )
    cost = F.col("base_cost").cast("double")
    km = F.col("distance_km").cast("double")
    has_distinct_distances = F.min("distance_km") < F.max("distance_km")
    return (
        deliveries.filter("base_cost IS NOT NULL AND distance_km > 0")
        .groupBy("delivery_id")
        .agg(latest_bill.alias("bill"))
        .select("bill.*")
        .groupBy("hub_id", "currency")
        .agg(
            F.count("*").alias("deliveries"),
            F.when(has_distinct_distances, F.regr_intercept(cost, km)).alias(
                "fixed_fee"
            ),
            F.when(has_distinct_distances, F.regr_slope(cost, km)).alias("rate_per_km"),
            F.avg(cost).alias("mean_cost"),
        )
    )
