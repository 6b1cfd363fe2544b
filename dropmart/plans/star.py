"""Load staged delivery events into the star schema.

A load writes staging and dimensions before the fact table to preserve referential integrity.
Each write is tagged with the load's label and is idempotent, so an interrupted load can safely
be rerun.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.operators.calendar import build_date_dimension
from dropmart.operators.facts import delivery_facts
from dropmart.operators.members import (
    COURIER,
    HUB,
    Dimension,
    build_new_members,
    find_new_ids,
)
from dropmart.operators.staging import stage_deliveries, valid_only
from dropmart.plans.warehouse import Warehouse
from dropmart.session import run_concurrently
from dropmart.sources.folders import materialize


@dataclass(frozen=True)
class Load:
    """A batch of raw delivery ``events`` to load into the staging and fact tables.

    A load appends to the tables, or overwrites them if ``is_full``. A revision contains every event
    that belongs in the star schema but, unlike a full load, preserves their existing fact rows.
    """

    label: str
    events: DataFrame
    loaded_at: datetime
    is_full: bool = False
    is_revision: bool = False


def add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    loaded_at: datetime,
    label: str = "",
) -> None:
    """Insert new IDs from ``staged`` into a dimension. Existing members and keys never change."""
    table = warehouse.table(dimension.table)
    members = table.read()
    new_members = build_new_members(
        find_new_ids(staged, members, dimension), members, dimension, loaded_at
    )
    if table.exists():
        table.append(new_members, label)
    else:
        # Copy the seed members so the star schema can be read without the input directory.
        table.replace(members.unionByName(new_members), label)


def extend_date_dimension(
    warehouse: Warehouse,
    staged: DataFrame,
    label: str = "",
    *,
    cover_promised: bool = False
) -> None:
    """Append missing dates to the date dimension so it covers the date range of ``staged``."""
    table = warehouse.table("dim_date")
    dates = build_date_dimension(staged, cover_promised=cover_promised)
    table.append(dates.join(table.read(), "date_key", "left_anti"), label)


def load_dimensions(warehouse: Warehouse, load: Load) -> DataFrame:
    """Write staging and dimensions, and return the staged events that need fact rows."""
    staged = _store_staging(warehouse, stage_deliveries(load.events), load)
    if load.is_revision:
        facts = warehouse.read("fact_delivery")
        staged = materialize(
            staged.join(facts, F.expr("raw_delivery_id = fact_id"), "left_anti")
        )
    run_concurrently(
        warehouse.spark,
        lambda: add_members(warehouse, HUB, staged, load.loaded_at, load.label),
        lambda: add_members(warehouse, COURIER, staged, load.loaded_at, load.label),
        lambda: extend_date_dimension(warehouse, staged, load.label),
    )
    return staged


def load_star(warehouse: Warehouse, load: Load) -> None:
    """Run a load end to end, or resume it if it was interrupted."""
    staged = load_dimensions(warehouse, load)
    hubs = warehouse.read(HUB.table)
    couriers = warehouse.read(COURIER.table)
    facts = delivery_facts(staged, hubs, couriers, load.loaded_at)
    if load.is_revision:
        valid_ids = valid_only(load.events).selectExpr("raw_delivery_id AS fact_id")
        facts = facts.unionByName(
            warehouse.read("fact_delivery").join(valid_ids, "fact_id", "semi")
        )
    # Sorting within partitions lets date-range queries skip row groups and needs no shuffle.
    _write_table(
        warehouse, "fact_delivery", facts.sortWithinPartitions("date_key"), load
    )


def _store_staging(warehouse: Warehouse, staged: DataFrame, load: Load) -> DataFrame:
    """Write the staged events if staging is enabled, and return them.

    The staging table must contain all loaded events, so a later incremental load never creates it.
    """
    staging_table = warehouse.table("stg_deliveries")
    fact_table = warehouse.table("fact_delivery")
    commits = staging_table.current_commits()
    is_overwrite = load.is_full or load.is_revision
    if not warehouse.keeps_staging or not (
        is_overwrite or commits or not fact_table.exists()
    ):
        return staged
    if is_overwrite or not commits or commits[0].label:
        return _write_table(warehouse, "stg_deliveries", staged, load)
    # An unlabeled snapshot comes from a standalone staging job and may already hold these events.
    min_id = staged.agg(F.min("raw_delivery_id")).first()[0]
    already_staged = staging_table.read_commits(commits[0]).filter(
        F.col("raw_delivery_id") >= F.lit(min_id)
    )
    staging_table.append(
        staged.join(already_staged, "raw_delivery_id", "left_anti"), load.label
    )
    return staged


def _write_table(
    warehouse: Warehouse, name: str, df: DataFrame, load: Load
) -> DataFrame:
    table = warehouse.table(name)
    write = table.replace if load.is_full or load.is_revision else table.append
    return write(df, load.label)
