"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudo-random sort key, which shuffles each source deterministically. A
source's budget is a number of full passes (*epochs*) plus a remainder, which is taken from the
start of that order. The keys are uniform, so equal-width key ranges partition even the largest
source evenly. A document's word offset is the total of the preceding ranges plus a running sum
within its own, so no task has to process a whole source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.documents import (
    WORD_PATTERN,
    pack_rows,
    repartition_small_input,
    replace_text,
    split_words,
)
from dropmart.operators.keys import assign_sequential_keys
from dropmart.session import get_shuffle_partitions
from dropmart.sources.folders import Scratch

_RANGES_PER_PARTITION = 4

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, where the key ``None`` matches the null source."""
    weight = F.lit(default_weight)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = assign_sequential_keys(
            sources, "rank", [F.asc_nulls_last("source")], after=-1
        )
        weight_idx = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn("weight", F.lit(list(weights))[weight_idx]).drop(
            "rank"
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing the sources of a corpus.

    Attributes:
        weighting: Assigns the source weights. Sources with null or non-positive weight get no words.
        scale: The size of the mix as a multiple of the corpus word count.
        max_epochs: Caps each source at this multiple of its word count. Any excess is redistributed
            to the other sources by weight; if all are capped, the mix is smaller.
        seed: Random seed for the document order.
    """

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words the mix takes from each input row, including repeats.

    The output columns are ``doc_id``, ``size`` (words), ``source_size``, ``target`` (per source),
    ``taken`` and ``source``. Within a source, ``taken`` sums to the rounded target. Null is treated
    as a regular source, null or empty texts have size 0, and duplicate rows count separately. The
    result does not depend on the order or partitioning of the input. Long texts are counted in
    full, other columns are ignored, and empty input returns no rows.
    """
    plan = _build_plan(
        docs.select("doc_id", "text", "source"), config, F.col("row.source")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.col("cargo").alias("source"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs``, once for each zero-based ``epoch`` in which they are sampled.

    In each source, the document that exhausts the budget is truncated after the last word that
    fits. Rows without words are dropped. An existing ``epoch`` column is replaced.
    """
    plan = _build_plan(docs, config, F.col("row")).filter("taken > 0")
    copies = plan.selectExpr(
        "*", "explode(sequence(0L, (taken - 1) div size)) AS epoch"
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    words_with_whitespace = F.regexp_extract_all(
        "cargo.text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated = replace_text(
        F.col("cargo"),
        F.concat_ws("", F.slice(words_with_whitespace, 1, remaining_words)),
        docs,
    )
    row = F.when(remaining_words < F.col("size"), truncated).otherwise(F.col("cargo"))
    return copies.select(row.withField("epoch", F.col("epoch")).alias("row")).select(
        "row.*"
    )


def _build_plan(docs: DataFrame, config: MixConfig, payload: Column) -> DataFrame:
    """Build the sampling plan, carrying only ``payload`` from each row through the shuffle."""
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text_hash"), 1
    )
    rows = repartition_small_input(pack_rows(docs)).select(
        "doc_id",
        payload.alias("cargo"),
        # Struct equality is null-safe for fields, so a plain equi-join keeps the null source.
        F.struct("row.source").alias("origin"),
        F.size(split_words("row.text")).cast("bigint").alias("size"),
        sort_key.alias("key"),
        F.shiftright(F.shiftright(sort_key, 32) * n_ranges, 31).alias("range"),
    )
    with Scratch(docs.sparkSession) as scratch:
        by_range = rows.groupBy("origin", "range")
        range_sizes = scratch.store(by_range.agg(F.sum("size").alias("size")))
        sources = range_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        weighted = scratch.store(config.weighting(sources.select("*", "origin.source")))
        range_offsets = range_sizes.withColumn(
            "range_start", _cumulative_words_before(["origin"], "range")
        )
        range_offsets = scratch.result(
            range_offsets.drop("size").join(
                _allocate_source_targets(weighted, config), "origin"
            )
        )
    word_offset = F.col("range_start") + _cumulative_words_before(
        ["origin", "range"], "key"
    )
    return (
        rows.join(range_offsets, ["origin", "range"])
        .withColumns(
            {"before": word_offset, "budget": F.round("target").cast("bigint")}
        )
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn(
            "extra", F.expr("greatest(budget - epochs * source_size - before, 0)")
        )
        .withColumn("taken", F.expr("epochs * size + least(extra, size)"))
    )


def _cumulative_words_before(partition_cols: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (config.scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = next_estimate
