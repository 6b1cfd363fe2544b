"""Courier edits applied to the current dimension (SCD Type 1) and as a history (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.functions.ids import normalize_id
from dropmart.operators.members import COURIER, build_new_members
from dropmart.operators.sequences import (
    split_hot_keys,
    with_nearest_non_null,
    with_row_number,
)
from dropmart.operators.upsert import upsert
from dropmart.plans.warehouse import Warehouse
from dropmart.reports.couriers import effective_edits
from dropmart.sources.folders import materialize

_EDITABLE_COLUMNS = ("courier_name", "is_active")


def merge_courier_edits(
    warehouse: Warehouse, edits: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert each courier's latest edit, by ``update_no``, into the stored courier dimension.

    Existing members keep their surrogate key, id spelling and ``created_at``; new couriers are
    inserted. Returns the full dimension with each member's ``outcome``.
    """
    table = warehouse.table(COURIER.table)
    members = table.read()
    latest_edits = (
        edits.groupBy(normalize_id("courier_id").alias("_match"))
        .agg(
            F.min("courier_id").alias("courier_id"),
            F.max_by(F.struct(*_EDITABLE_COLUMNS), "update_no").alias("edit"),
        )
        .select("courier_id", "edit.*")
    )
    merged = materialize(upsert(members, latest_edits, "courier_id", _EDITABLE_COLUMNS))
    new_couriers = merged.filter("outcome = 'inserted'").drop(
        "courier_key", "created_at"
    )
    result = merged.filter("outcome != 'inserted'").unionByName(
        build_new_members(new_couriers, members, COURIER, loaded_at)
    )
    table.replace(result)
    return result


def build_courier_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a courier's name and active flag.

    No-op edits do not create a version. ``valid_to`` is exclusive, and null for the current
    version.
    """
    key, order = "courier_id", ["changed_utc"]
    attributes = F.struct(*_EDITABLE_COLUMNS)
    sliced_edits = split_hot_keys(effective_edits(edits), key, order)
    changes = with_nearest_non_null(
        sliced_edits, key, order, "before", attributes
    ).filter(~attributes.eqNullSafe(F.col("before")))
    versions = with_row_number(changes, key, order, "version_no")
    history = with_nearest_non_null(
        versions, key, order, "valid_to", F.col("changed_utc"), ahead=True
    )
    return history.select(
        key,
        F.col("version_no").cast("int"),
        *_EDITABLE_COLUMNS,
        F.col("changed_utc").alias("valid_from"),
        "valid_to",
    )
