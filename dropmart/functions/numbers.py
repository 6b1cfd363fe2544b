"""Decimal division with exact rounding for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName, as_column


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int = 15
) -> Column:
    """Divide and round to two decimals, half away from zero; null if the denominator is zero.

    The quotient is first truncated to three decimals to avoid double rounding. Plain decimal
    division rounds its last digit, which can make a value just below the midpoint round up.
    """
    thousandths = F.call_function(
        "div",
        as_column(numerator).cast("decimal(30,3)") * 1000,
        F.nullifzero(denominator),
    )
    return (thousandths * Decimal("0.001")).cast(f"decimal({precision},2)")


def percent(part: ColumnOrName, total: ColumnOrName, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`safe_divide`."""
    return safe_divide(as_column(part) * 100, total, precision)
