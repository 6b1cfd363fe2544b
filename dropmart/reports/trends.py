"""KPIs over time.

Hub id matching is case- and accent-insensitive. Windows run over each hub's daily or weekly
aggregates, so window partition size depends on the date range, not on the number of events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.columns import grain_name
from dropmart.functions.dates import day_of, day_of_week, iso_year, month_of
from dropmart.functions.events import is_event_type
from dropmart.functions.measures import (
    delay_minutes,
    has_drop_times,
    is_late,
    kpi_columns,
    sum_totals,
    on_time_rate,
)
from dropmart.functions.numbers import percent, safe_divide
from dropmart.functions.times import to_local
from dropmart.reports.kpis import totals_by, totals_by_member


def kpi_rollup(deliveries: DataFrame) -> DataFrame:
    """Compute KPIs by promised month and hub; ``grain`` labels the subtotals and grand total."""
    monthly = totals_by_member(
        deliveries, "hub_id", month_start=month_of("promised_drop_utc")
    )
    return (
        monthly.cube("month_start", "hub_id")
        .agg(
            grain_name(month="month_start", hub="hub_id").alias("grain"), *sum_totals()
        )
        .select("grain", "month_start", "hub_id", *kpi_columns())
    )


def kpi_daily_local(deliveries: DataFrame) -> DataFrame:
    """Compute KPIs for each local business day on which a drop was promised."""
    promised_df = deliveries.filter("promised_drop_utc IS NOT NULL")
    daily = totals_by(promised_df, local_date=day_of(to_local("promised_drop_utc")))
    return daily.select("local_date", *kpi_columns())


def kpi_weekly_change(deliveries: DataFrame) -> DataFrame:
    """Compute each hub's on-time rate by ISO week and week-over-week change (null after a gap)."""
    week_start = F.trunc(day_of("promised_drop_utc"), "week")
    weekly = totals_by_member(deliveries, "hub_id", monday=week_start).dropna(
        subset=["hub_id", "monday"]
    )
    hub_window = Window.partitionBy("hub_id").orderBy("monday")
    is_consecutive = F.datediff("monday", F.lag("monday").over(hub_window)) == 7
    rate = F.col("on_time_rate_pct")
    rate_change = F.when(is_consecutive, rate - F.lag(rate).over(hub_window))
    return weekly.withColumn("on_time_rate_pct", on_time_rate()).select(
        "hub_id",
        iso_year("monday").alias("iso_year"),
        F.weekofyear("monday").alias("iso_week"),
        "total_deliveries",
        rate,
        rate_change.cast("decimal(5,2)").alias("rate_change"),
    )


def kpi_rolling_week(deliveries: DataFrame) -> DataFrame:
    """Compute each hub's rolling seven-day on-time rate for every day in its date range."""
    daily = totals_by_member(
        deliveries, "hub_id", day=day_of("promised_drop_utc")
    ).dropna(subset=["hub_id", "day"])
    hub_window = Window.partitionBy("hub_id")
    fill_end_date = F.coalesce(F.lead("day").over(hub_window.orderBy("day")) - 1, "day")
    gap_filled_df = (
        daily.withColumn("until", fill_end_date)
        .withColumn("full_date", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "hub_id",
            "full_date",
            "if(full_date = day, total_deliveries, 0) AS total_deliveries",
            "if(full_date = day, on_time_deliveries, 0) AS on_time",
        )
    )
    rolling_window = hub_window.orderBy("full_date").rowsBetween(-6, 0)
    return gap_filled_df.select(
        "hub_id",
        "full_date",
        "total_deliveries",
        F.sum("total_deliveries").over(rolling_window).alias("total_7d"),
        F.sum("on_time").over(rolling_window).alias("on_time_7d"),
    ).withColumn("on_time_rate_7d", percent("on_time_7d", "total_7d"))


def weekday_hour_profile(deliveries: DataFrame) -> DataFrame:
    """Compute drop delay metrics for each of the 168 hours of the week, by local promised time."""
    local_ts = to_local("promised_drop_utc")
    hourly_totals = (
        deliveries.filter(is_event_type("drop") & has_drop_times())
        .groupBy(
            day_of_week(local_ts).alias("day_of_week"),
            F.hour(local_ts).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("drops"),
            F.sum(is_late()).alias("late_drops"),
            F.sum(delay_minutes()).alias("delay_sum"),
        )
    )
    hour_spine = deliveries.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    return hour_spine.join(hourly_totals, hour_spine.columns, "left").select(
        *hour_spine.columns,
        F.zeroifnull("drops").alias("drops"),
        F.zeroifnull("late_drops").alias("late_drops"),
        percent("late_drops", "drops").alias("late_pct"),
        safe_divide("delay_sum", "drops").alias("avg_delay_minutes"),
    )
