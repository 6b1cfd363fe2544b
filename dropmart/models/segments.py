"""Courier segmentation by volume, punctuality and trip distance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.events import is_event_type
from dropmart.functions.measures import has_drop_times, is_on_time
from dropmart.sources.folders import materialize

_CLUSTERING_FEATURES = ("ln(drops)", "on_time_share", "avg_km")


def courier_segments(
    deliveries: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each courier's profile and k-means ``segment``, numbered from 1 by ascending volume.

    The three features are standardised first so that they have equal weight.
    """
    profiles = materialize(
        deliveries.filter(is_event_type("drop") & has_drop_times())
        .filter("courier_id IS NOT NULL AND distance_km IS NOT NULL")
        .groupBy("courier_id")
        .agg(
            F.count("*").alias("drops"),
            F.avg(is_on_time()).alias("on_time_share"),
            F.expr("double(sum(distance_km) / count(*))").alias("avg_km"),
        )
    )
    stats = profiles.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
            for x in _CLUSTERING_FEATURES
        )
    ).first()
    scaled_cols = [
        (F.expr(x) - mean) / std
        for x, (mean, std) in zip(_CLUSTERING_FEATURES, stats)
        if std
    ]
    if not scaled_cols:
        return profiles.withColumn("segment", F.lit(1))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    return model.transform(features_df).select(
        *profiles.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )
