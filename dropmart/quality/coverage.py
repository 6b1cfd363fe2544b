"""Checks for missing dimension members and valid delivery events excluded from reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.dates import day_of
from dropmart.operators.calendar import date_bounds
from dropmart.operators.members import COURIER, HUB, Dimension, find_new_ids


def unseen_members(
    deliveries: DataFrame, hubs: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Return IDs the next load would insert. Members are never deleted, so catch typos here."""

    def find_missing_members(members: DataFrame, dimension: Dimension) -> DataFrame:
        return find_new_ids(deliveries, members, dimension).select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.id).alias("member_id"),
        )

    return find_missing_members(hubs, HUB).unionByName(
        find_missing_members(couriers, COURIER)
    )


def report_coverage(deliveries: DataFrame) -> DataFrame:
    """Count the events excluded from the daily, hub and courier reports.

    Returns one row that also holds the calendar bounds. An event can count under several reasons.
    """
    bounds = date_bounds(deliveries).select(F.struct("start_dt", "end_dt")).scalar()
    is_beyond_calendar = day_of("promised_drop_utc") > bounds["end_dt"]
    counts = deliveries.withColumn("beyond", is_beyond_calendar).selectExpr(
        "count(*) AS events",
        "count_if(promised_drop_utc IS NULL) AS without_promise",
        "count_if(beyond) AS beyond_calendar",
        "count_if(hub_id IS NULL) AS without_hub",
        "count_if(courier_id IS NULL) AS without_courier",
    )
    return counts.withColumn("calendar", bounds).select("calendar.*", *counts.columns)
