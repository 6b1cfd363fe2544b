"""Model features that stay finite and non-null even when source values are missing or invalid."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName, as_column, to_flag
from dropmart.functions.times import to_local

# Three harmonics are enough to capture the lunch and evening peaks.
_DAILY_HARMONICS = 3


def impute_and_clamp(
    value: ColumnOrName, low: float, typical: float, high: float
) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, imputing ``typical`` if null or non-positive."""
    value = as_column(value).cast("double")
    return F.when(
        value > 0, F.greatest(F.lit(low), F.least(value, F.lit(high)))
    ).otherwise(typical)


def missing_indicator(value: ColumnOrName) -> Column:
    """Return 1 where :func:`impute_and_clamp` imputes a value, so that a model can adjust for it."""
    return 1 - to_flag(as_column(value) > 0)


def trip_km() -> Column:
    """Return ``distance_km``, imputed and clamped to a plausible range for a courier trip."""
    return impute_and_clamp("distance_km", low=0.2, typical=5.0, high=50.0)


def time_of_day_features(utc_col: str) -> dict[str, Column]:
    """Return Fourier features of the local time of day, so that a regression can model peak hours."""
    local_ts = to_local(utc_col)
    angle = (F.hour(local_ts) + F.minute(local_ts) / 60) * (2 * math.pi / 24)
    return {
        f"day_{name}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in range(1, _DAILY_HARMONICS + 1)
        for name, trig_fn in (("sin", F.sin), ("cos", F.cos))
    }
