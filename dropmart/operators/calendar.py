"""A gap-free date dimension spanning a set of delivery events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.dates import calendar_attributes, day_of


def date_bounds(deliveries: DataFrame, *, cover_promised: bool = False) -> DataFrame:
    """Return one row with ``start_dt`` and ``end_dt``, both null if no event has a promised time.

    The range runs from the earliest promised date to the latest drop date, falling back to the
    promised date for events without a drop. An early drop whose promised date is past the end has
    no calendar row and is missing from the daily reports, unless ``cover_promised`` is set.
    """
    combine = F.greatest if cover_promised else F.coalesce
    start = F.min("promised_drop_utc")
    end = F.greatest(start, F.max(combine("actual_drop_utc", "promised_drop_utc")))
    return deliveries.agg(
        day_of(start).alias("start_dt"),
        F.when(start.isNotNull(), day_of(end)).alias("end_dt"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one ``full_date`` row per day from ``start_dt`` to ``end_dt``, inclusive."""
    return bounds.select(F.explode(F.sequence("start_dt", "end_dt")).alias("full_date"))


def build_date_dimension(
    deliveries: DataFrame, *, cover_promised: bool = False
) -> DataFrame:
    """Build the date dimension rows for the given events."""
    bounds = date_bounds(deliveries, cover_promised=cover_promised)
    return date_spine(bounds).select(calendar_attributes("full_date"))


def calendar_head_and_tail(days: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``first`` and ``last`` n rows of a calendar, which may overlap if it is short."""
    first = days.orderBy("full_date").limit(n).select(F.lit("first").alias("edge"), "*")
    last = (
        days.orderBy(F.desc("full_date"))
        .limit(n)
        .select(F.lit("last").alias("edge"), "*")
    )
    return first.unionByName(last)
