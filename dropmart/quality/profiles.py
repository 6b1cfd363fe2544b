"""Data and ingestion profiling for the raw logs, including invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from dropmart.functions.dates import day_of
from dropmart.functions.ids import normalize_id
from dropmart.functions.times import DAY, HOUR, MILLISECOND, elapsed, to_local
from dropmart.operators.joins import join_summary
from dropmart.operators.quantiles import exact_quantiles
from dropmart.reports.logs import union_raw_logs


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts and the maximum string length for each column.

    Each column is a separate branch of the query plan. Together the branches read a Parquet table
    once, and each shuffles only one column's distinct values, in their native type.
    """

    def profile_column(field: StructField) -> DataFrame:
        value_counts = df.groupBy(F.col(field.name).alias("value")).count()
        is_string = isinstance(field.dataType, StringType)
        return value_counts.selectExpr(
            "zeroifnull(sum(count)) AS row_count",
            "zeroifnull(sum(count) FILTER (WHERE value IS NULL)) AS null_count",
            "count(value) AS distinct_count",
            (
                "max(length(value)) AS max_chars"
                if is_string
                else "int(NULL) AS max_chars"
            ),
        ).select(F.lit(field.name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile_column, df.schema))


def ingest_lag(raw_orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Summarize ingestion lag by table, source system and local ingestion date."""
    group_cols = ["table_name", "src_system", "ingest_day"]
    events = union_raw_logs(
        raw_orders, raw_deliveries, "src_system", "event_ts_utc", "ingest_ts_ist"
    )
    lags = events.withColumns(
        {
            "ingest_day": day_of("ingest_ts_ist"),
            "lag": elapsed(to_local("event_ts_utc"), "ingest_ts_ist", MILLISECOND),
        }
    )
    lag = F.col("lag")
    counts = lags.groupBy(*group_cols).agg(
        F.count("*").alias("events"),
        F.count_if(lag < 0).alias("negative_lag"),
        F.count_if(lag > HOUR // MILLISECOND).alias("over_hour"),
        F.count_if(lag > DAY // MILLISECOND).alias("over_day"),
        F.max(lag).alias("longest"),
    )
    medians = exact_quantiles(lags, group_cols, "lag", {"median_lag_ms": 50}).drop(
        "value_count"
    )
    return (
        counts.join(medians, group_cols)
        .withColumn("max_lag_ms", F.col("longest"))
        .drop("longest")
    )


def id_spelling_variants(raw_deliveries: DataFrame) -> DataFrame:
    """Find hub and courier IDs with multiple spellings and map each to the most frequent one.

    Spellings are variants of one ID if they differ only in case, accents or surrounding spaces.
    """
    ids = raw_deliveries.selectExpr(
        "stack(2, 'hub', hub_id, 'courier', courier_id) AS (id_kind, spelling)"
    )
    spelling_counts = (
        ids.filter("spelling IS NOT NULL")
        .groupBy("id_kind", "spelling")
        .agg(F.count("*").alias("events"))
        .withColumn("family", normalize_id(F.trim("spelling")))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("events"), "spelling"))
    variant_groups = (
        spelling_counts.groupBy("id_kind", "family")
        .agg(most_frequent.alias("usual_spelling"), F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    return join_summary(spelling_counts, variant_groups, ["id_kind", "family"]).drop(
        "family", "variants"
    )
