"""Aggregate expressions that select one event per group.

Events are ordered by ``event_ts_utc``, with the unique raw id as a tiebreaker. These expressions
support partial aggregation, so each task emits one row per group before the shuffle, regardless
of how many events an order or delivery has.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName


def is_event_type(event_type: str) -> Column:
    """Check whether ``event_type`` exactly matches the given value."""
    return F.col("event_type") == event_type


def first_event_time(event_type: str) -> Column:
    """Return the group's earliest timestamp for an event type, or null if there is none."""
    return F.min(F.when(is_event_type(event_type), F.col("event_ts_utc")))


def latest_event(
    raw_id_col: str, *fields: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the latest event matching ``where`` as a (timestamp, raw id, fields) struct."""
    return F.max(_sortable_event_struct(raw_id_col, fields, where))


def earliest_event(
    raw_id_col: str, *fields: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the earliest event matching ``where`` as a (timestamp, raw id, fields) struct."""
    return F.min(_sortable_event_struct(raw_id_col, fields, where))


def latest_non_null(raw_id_col: str, column: str) -> Column:
    """Return the group's latest non-null value of a column."""
    return latest_event(raw_id_col, column, where=F.col(column).isNotNull())[
        column
    ].alias(column)


def _sortable_event_struct(
    raw_id_col: str, fields: tuple[ColumnOrName, ...], where: Column | None
) -> Column:
    event = F.struct("event_ts_utc", raw_id_col, *fields)
    return event if where is None else F.when(where, event)
