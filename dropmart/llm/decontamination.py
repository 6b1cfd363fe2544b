"""Finding documents that contain a benchmark item, word for word or slightly changed.

An item is compared with an equally long passage by the exact weighted Jaccard similarity of their
shingles. To reach a similarity of t, the passage must hold at least the share t of the item's
weight. So every shingle of every document is looked up in an index of the items, and the passages
in which the hits weigh that much are compared. No match is lost.

On request, SimHash picks the passages instead. Documents are then cut into overlapping windows
sized to the items, and an item is fingerprinted at every offset, so wherever it lies in a document,
one of its windows coincides with one of the document's. A multi-index over Hamming blocks finds
every pair within the radius.

Only built-in functions are used, and either index is broadcast to the documents.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    repartition_small_input,
    exclude_documents,
)
from dropmart.llm.simhash import (
    WindowShape,
    block_flip_masks,
    block_keys,
    choose_window_shape,
    window_fingerprints,
)
from dropmart.operators.joins import join_summary
from dropmart.operators.keys import assign_sequential_keys
from dropmart.sources.folders import Scratch

# Long texts are fingerprinted in overlapping segments. This is a multiple of every stride.
_SEGMENT_WORDS = 8_192

# Bounds on similarity are lowered by this much, so that rounding cannot lose a match.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """When a passage counts as an item.

    Attributes:
        radius: If given, only passages with a window whose SimHash is within this Hamming distance
            of the item's are compared. That finds all verbatim items but misses some edited ones.
        shingle_words: The length of the shingles that are compared. A shingle weighs its number of
            occurrences, divided by the number of items that have it, so that wording which many
            items share counts for little.
        min_similarity: The weighted Jaccard similarity from which a passage matches.
        min_item_words: Shorter items, such as "Yes" or "None of these", are no evidence of a leak.
        index_entries: The most entries, of about 60 bytes, to broadcast at once. A larger index is
            applied in parts, with one pass over the documents for each.
    """

    radius: int | None = None
    shingle_words: int = 3
    min_similarity: float = 0.6
    min_item_words: int = 8
    index_entries: int = 2_000_000


class _Benchmark(NamedTuple):
    """The distinct items, stored so that no query's plan has to derive them again.

    Attributes:
        wordings: Each ``item`` with the ``hashes`` of its words.
        shingles: How often each ``shingle`` is ``in_item``, and the shingle's ``weight``.
    """

    wordings: DataFrame
    shingles: DataFrame


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The best matching passage for each document and ``item_id`` that have one.

    Words are runs of letters and digits, in lower case, so punctuation and spacing do not matter.
    Null and empty texts match nothing, on either side, and repeated rows count once. The columns
    are the document's key, ``item_id``, ``start`` (in words, from 0) and ``similarity``; of equally
    good passages the first is given. Long texts are searched whole, null ids are carried along,
    other columns are ignored, and an empty table on either side gives no rows.
    """
    hashes = _word_hashes("text").alias("hashes")
    usable = F.size("hashes") >= max(matching.min_item_words, matching.shingle_words)
    with Scratch(docs.sparkSession) as scratch:
        named = scratch.store(items.select("item_id", hashes).filter(usable).distinct())
        named = named.withColumn("item", F.xxhash64("hashes"))
        wordings = scratch.store(named.select("item", "hashes").distinct())
        shingles = scratch.store(_item_shingles(wordings, matching.shingle_words))
        benchmark = _Benchmark(wordings, shingles)
        candidates = (
            _find_shingle_candidates
            if matching.radius is None
            else _find_simhash_candidates
        )
        passages = candidates(
            repartition_small_input(select_keyed_text(docs)),
            benchmark,
            matching,
            scratch,
        )
        best = (
            _compute_weighted_jaccard(passages, benchmark, matching.shingle_words)
            .filter(F.col("similarity") >= matching.min_similarity)
            .groupBy(*DOCUMENT_KEY, "item")
            .agg(
                F.max_by("start", F.struct("similarity", -F.col("start"))).alias(
                    "start"
                ),
                F.max("similarity").alias("similarity"),
            )
        )
        leaks = best.join(named, "item").select(
            *DOCUMENT_KEY, "item_id", "start", "similarity"
        )
        return scratch.result(leaks)


def score_contamination(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """For each input row: ``doc_id``, ``contaminated``, ``n_items`` and the best ``similarity``."""
    found = find_leaks(docs, items, matching).groupBy(*DOCUMENT_KEY)
    found = found.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return join_summary(select_keyed_text(docs), found, DOCUMENT_KEY, "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows, with all their columns, in which :func:`find_leaks` finds nothing."""
    return exclude_documents(docs, find_leaks(docs, items, matching))


def _word_hashes(text: str) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _build_shingle_index(in_items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each item's shingles with their ``weight``, and the weight of hits ``needed`` for a match.

    Wording that many items share would hit them all. So an item's lightest shared shingles, up to
    half the weight that a match takes, are not looked up but credited to every passage.
    """
    item = Window.partitionBy("item")
    mass = F.col("weight") * F.col("in_item")
    least = F.sum(mass).over(item) * (matching.min_similarity - _TOLERANCE)
    is_light = F.sum(mass).over(item.orderBy("weight", "shingle")) <= least / 2
    credit = F.sum(F.when(F.col("credited"), mass).otherwise(0)).over(item)
    return (
        in_items.withColumn("credited", is_light & (F.col("weight") < 1))
        .withColumn("needed", least - credit)
        .withColumn("n_shingles", F.sum("in_item").over(item).cast("int"))
        .filter("NOT credited")
        .select("shingle", "item", "n_shingles", "needed", "weight")
    )


def _find_shingle_hits(
    texts: DataFrame, in_items: DataFrame, matching: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Each entry of the index with each document and ``place`` that has its shingle."""
    shingles = _shingles(F.col("hashes"), matching.shingle_words)
    probes = texts.withColumn("hashes", _word_hashes("text"))
    probes = probes.select(
        *DOCUMENT_KEY, F.posexplode(shingles).alias("place", "shingle")
    )
    index = _build_shingle_index(in_items, matching)
    index = assign_sequential_keys(
        index, "entry", ["item", "shingle"], -1, scratch.store
    )
    found = []
    for first in range(0, max(index.count(), 1), matching.index_entries):
        part = index.filter(
            F.col("entry").between(first, first + matching.index_entries - 1)
        )
        hits = probes.join(F.broadcast(part), "shingle").drop("shingle", "entry")
        found.append(scratch.store(hits.distinct()))
    return reduce(DataFrame.union, found)


def _find_shingle_candidates(
    texts: DataFrame, benchmark: _Benchmark, matching: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Each item-sized ``passage`` whose hits weigh enough for it to match the item."""
    place, weight = F.col("place"), F.col("weight")
    # As a passage slides along the text, each hit enters it at one start and leaves at another.
    enters = F.struct(
        F.greatest(place - F.col("n_shingles") + 1, F.lit(0)).alias("start"), weight
    )
    leaves = F.struct((place + 1).alias("start"), (-weight).alias("weight"))
    sliding = Window.partitionBy(*DOCUMENT_KEY, "item").orderBy("start")
    stretches = scratch.store(
        _find_shingle_hits(texts, benchmark.shingles, matching, scratch)
        .select(
            *DOCUMENT_KEY,
            "item",
            "n_shingles",
            "needed",
            F.inline(F.array(enters, leaves)),
        )
        .withColumns(
            {"held": F.sum(weight).over(sliding), "end": F.lead("start").over(sliding)}
        )
        .filter("held >= needed AND start < end")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("item", "n_shingles", "start", "end")).alias(
                "stretches"
            )
        )
    )

    def passages(stretch: Column) -> Column:
        n_words = stretch.n_shingles + matching.shingle_words - 1
        return F.transform(
            F.sequence(stretch.start, stretch.end - 1),
            lambda start: F.struct(
                stretch.item.alias("item"),
                start.alias("start"),
                F.slice("hashes", start + 1, n_words).alias("passage"),
            ),
        )

    return scratch.store(
        join_summary(texts, stretches, DOCUMENT_KEY)
        .withColumn("hashes", _word_hashes("text"))
        .select(*DOCUMENT_KEY, F.inline(F.flatten(F.transform("stretches", passages))))
        .distinct()
    )


def _item_windows(wordings: DataFrame, shapes: list[WindowShape]) -> DataFrame:
    """The windows of each item's own shape at every offset, with one row per Hamming block."""
    shifted = wordings.selectExpr(
        "*", "explode(sequence(0, shape.stride - 1)) AS shift"
    ).select(
        "item",
        "shape",
        "shift",
        F.size("hashes").alias("item_words"),
        F.expr("slice(hashes, shift + 1, size(hashes))").alias("hashes"),
    )
    return (
        window_fingerprints(shifted, shapes)
        .filter(F.struct("stride", "blocks") == F.col("shape"))
        .select(
            "item",
            "item_words",
            (F.col("shift") + F.col("window_start")).alias("item_offset"),
            F.col("fingerprint").alias("item_fingerprint"),
            F.explode(block_keys()).alias("block_key"),
        )
    )


def _find_simhash_candidates(
    texts: DataFrame, benchmark: _Benchmark, matching: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Each item-sized ``passage`` that has a window within the radius of the item's window."""
    wordings = benchmark.wordings.withColumn(
        "shape", choose_window_shape(F.size("hashes"))
    )
    in_use = wordings.groupBy("shape").agg(F.max(F.size("hashes"))).collect()
    shapes = sorted(WindowShape(*shape) for shape, _ in in_use) or [WindowShape(1, 1)]
    longest = max((size for _, size in in_use), default=0)

    segments = (
        texts.select(*DOCUMENT_KEY, _word_hashes("text").alias("hashes"))
        .selectExpr(
            "*", f"explode(sequence(0, size(hashes), {_SEGMENT_WORDS})) AS offset"
        )
        .withColumn(
            "hashes", F.slice("hashes", F.col("offset") + 1, _SEGMENT_WORDS + longest)
        )
    )
    probes = window_fingerprints(segments, shapes).withColumn(
        "block_key", F.explode(block_keys())
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    start = F.greatest(F.col("window_start") - F.col("item_offset"), F.lit(0))

    flips = block_flip_masks(matching.radius)
    order = ["item", "item_offset", "block_key"]
    windows = assign_sequential_keys(
        _item_windows(wordings, shapes), "entry", order, -1, scratch.store
    )
    per_part = max(matching.index_entries // len(flips), 1)
    found = []
    for first in range(0, max(windows.count(), 1), per_part):
        index = (
            windows.filter(F.col("entry").between(first, first + per_part - 1))
            .withColumn("flip", F.explode(F.lit(flips)))
            .withColumn("block_key", F.col("block_key").bitwiseXOR(F.col("flip")))
        )
        near = probes.join(F.broadcast(index), "block_key").filter(
            distance <= matching.radius
        )
        passages = near.select(
            *DOCUMENT_KEY,
            "item",
            (F.col("offset") + start).alias("start"),
            F.slice("hashes", start + 1, F.col("item_words")).alias("passage"),
        )
        found.append(scratch.store(passages.distinct()))
    return reduce(DataFrame.union, found).distinct()


def _compute_weighted_jaccard(
    passages: DataFrame, benchmark: _Benchmark, width: int
) -> DataFrame:
    """The sum of the lesser weights of the two sides' shingles over that of the greater ones.

    A passage that the end of its text cuts short counts as if unknown words followed.
    """
    wordings, in_items = benchmark
    items = wordings.select(
        "item", _shingles(F.col("hashes"), width).alias("item_shingles")
    )
    weights = in_items.select("shingle", "weight").distinct()
    totals = in_items.groupBy("item")
    totals = totals.agg(F.sum(F.col("weight") * F.col("in_item")).alias("item_total"))

    pair = [*DOCUMENT_KEY, "item", "start", "missing"]
    in_passages = (
        passages.withColumn("shingles", _shingles(F.col("passage"), width))
        .join(items, "item")
        .withColumn("missing", F.size("item_shingles") - F.size("shingles"))
        .filter(F.arrays_overlap("shingles", "item_shingles"))
        .select(*pair, F.explode("shingles").alias("shingle"))
        .groupBy(*pair, "shingle")
        .count()
    )
    weight = F.coalesce("weight", F.lit(1.0))
    common = F.sum(weight * F.least("count", F.zeroifnull("in_item")))
    return (
        in_passages.join(weights, "shingle", "left")
        .join(in_items.drop("weight"), ["item", "shingle"], "left")
        .groupBy(*pair)
        .agg(common.alias("common"), F.sum(weight * F.col("count")).alias("total"))
        .join(totals, "item")
        .selectExpr(
            "*",
            "round(common / (total + missing + item_total - common), 9) AS similarity",
        )
    )


def _item_shingles(wordings: DataFrame, width: int) -> DataFrame:
    """How often each shingle is ``in_item``, and each shingle's ``weight``."""
    shingles = _shingles(F.col("hashes"), width)
    in_items = wordings.select("item", F.explode(shingles).alias("shingle"))
    in_items = in_items.groupBy("item", "shingle").agg(F.count("*").alias("in_item"))
    weights = in_items.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    return join_summary(in_items, weights, ["shingle"])


def _shingles(hashes: Column, width: int) -> Column:
    openers = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
    return F.transform(
        openers,
        lambda word, at: F.xxhash64(
            word, *(hashes[at + step] for step in range(1, width))
        ),
    )
