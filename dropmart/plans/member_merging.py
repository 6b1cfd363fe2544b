"""Merge duplicate hub and courier dimension members caused by spaces around an ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.functions.ids import normalize_id
from dropmart.operators.members import COURIER, HUB, Dimension
from dropmart.plans.refresh import ReconciliationError
from dropmart.plans.warehouse import Warehouse
from dropmart.sources.folders import materialize

_DIMENSIONS_BY_KIND = {"hub": HUB, "courier": COURIER}


def merge_duplicates(warehouse: Warehouse) -> DataFrame:
    """Remap facts to the surviving member of each duplicate group and deactivate the others.

    Survivorship rules prefer members of the seed dimension in the input directory, then the highest
    fact count, then the smallest ID. Members keep their surrogate keys. Facts are remapped first,
    so a rerun after a crash selects the same survivors. Returns one row per member.
    """
    fact_table = warehouse.table("fact_delivery")
    merge_plans = {
        dimension: _with_survivors(warehouse, dimension)
        for dimension in _DIMENSIONS_BY_KIND.values()
    }
    duplicates_by_dim = {
        dim: plan.filter(F.col(dim.key) != F.col("survivor_key"))
        for dim, plan in merge_plans.items()
    }

    if any(
        not duplicates.filter("facts_before > 0").isEmpty()
        for duplicates in duplicates_by_dim.values()
    ):
        original = remapped = fact_table.read()
        for dimension, duplicates in duplicates_by_dim.items():
            remapped = (
                remapped.join(
                    duplicates.select(dimension.key, "survivor_key"),
                    dimension.key,
                    "left",
                )
                .withColumn(dimension.key, F.coalesce("survivor_key", dimension.key))
                .drop("survivor_key")
            )
        if (
            original.agg(*_control_totals()).first()
            != remapped.agg(*_control_totals()).first()
        ):
            raise ReconciliationError("Merging the members would lose or double facts")
        fact_table.replace(remapped.sortWithinPartitions("date_key"))

    for dimension, duplicates in duplicates_by_dim.items():
        if not duplicates.filter("is_active != 0").isEmpty():
            is_survivor = F.col(dimension.key) == F.col("survivor_key")
            is_active = F.when(is_survivor, F.col("is_active")).otherwise(0)
            merge_plans[dimension] = merge_plans[dimension].withColumn(
                "is_active", is_active
            )
            warehouse.table(dimension.table).replace(merge_plans[dimension])

    hubs, couriers = (
        _with_fact_count(
            merge_plans[dimension], fact_table.read(), dimension, "facts_after"
        ).select(
            F.lit(kind).alias("member_kind"),
            F.col(dimension.id).alias("member_id"),
            *("survivor_id", "is_active", "facts_before", "facts_after"),
        )
        for kind, dimension in _DIMENSIONS_BY_KIND.items()
    )
    return hubs.unionByName(couriers)


def _with_survivors(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    table = warehouse.table(dimension.table)
    seed_members = (
        table.spark.read.parquet(table.history)
        if table.history
        else table.read_commits()
    )
    members = table.read().join(
        seed_members.select(dimension.key, F.lit(True).alias("is_given")),
        dimension.key,
        "left",
    )
    members = _with_fact_count(
        members, warehouse.read("fact_delivery"), dimension, "facts_before"
    )
    survivor_window = Window.partitionBy(normalize_id(F.trim(dimension.id))).orderBy(
        F.desc("is_given"), F.desc("facts_before"), dimension.id
    )
    survivor_columns = {"survivor_key": dimension.key, "survivor_id": dimension.id}
    return materialize(
        members.withColumns(
            {
                name: F.first(source).over(survivor_window)
                for name, source in survivor_columns.items()
            }
        )
    )


def _with_fact_count(
    members: DataFrame, facts: DataFrame, dimension: Dimension, count_column: str
) -> DataFrame:
    with_counts = members.join(
        facts.groupBy(dimension.key).count(), dimension.key, "left"
    )
    return with_counts.withColumn(count_column, F.zeroifnull("count")).drop("count")


def _control_totals() -> list[Column]:
    return [F.count("*"), F.sum(F.xxhash64("fact_id").cast("decimal(28,0)"))]
