"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def grain_name(**dimensions: str) -> Column:
    """Label a cube row's grain from ``label=column`` pairs: ``month_hub``, ``hub`` or ``all``."""
    labels = [
        F.when(F.grouping(column) == 0, label) for label, column in dimensions.items()
    ]
    return F.coalesce(F.nullif(F.concat_ws("_", *labels), F.lit("")), F.lit("all"))
