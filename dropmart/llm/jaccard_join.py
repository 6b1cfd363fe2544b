"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

When all sets are sorted by the same global ordering, two sets with similarity at least t must share
one of their first ``size - ceil(t * size) + 1`` shingles, called the *prefix*. This holds for any
ordering, so candidates must pass the filter under all of them (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The first ordering, by ascending exact document
frequency, generates the candidates; the others are independent permutations. Candidates that pass
all filters are verified against their full sets.

Clustering avoids enumerating all pairs of duplicates. Identical sets are deduplicated before the
join. Sets that share a prefix shingle are first compared with a single pivot set, then only with
sets outside their connected component. Skipped pairs are already connected, so the components are
exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.arrays import (
    extend,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    run_bounds,
    segment_sums,
    to_lists,
)
from dropmart.llm.counting import (
    DocumentBlock,
    attach_corpus_counts,
    iter_counted_blocks,
)
from dropmart.llm.documents import (
    DOCUMENT_KEY,
    pack_rows,
    select_keyed_text,
    repartition_small_input,
)
from dropmart.operators.components import connected_components
from dropmart.operators.dedupe import first_per_key
from dropmart.operators.joins import join_summary
from dropmart.sources.folders import Scratch

_SETS_PER_SALT = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts match if their shingle sets' Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Not a valid similarity: {self}")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the similarity threshold."""
        return 100 * overlap.cast("bigint") >= self.percent * (
            size + other_size - overlap
        )


class SimilarityJoinResult(NamedTuple):
    """Join result grouped into equivalence classes of documents with identical shingle sets.

    Attributes:
        members: ``doc_id`` and ``class_id`` (the smallest id in its class) for each input row.
        pairs: ``class_id``, a greater ``other_id`` and their ``similarity`` for each matching pair.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets, as defined in :func:`similarity_components`.

    A cluster of n near-duplicates produces up to n^2 / 2 pairs. If clusters may be large and only
    membership is needed, use :func:`similarity_components`, which avoids enumerating the pairs.
    """
    with Scratch(docs.sparkSession) as scratch:
        profiles = _build_set_profiles(docs, similarity, scratch)
        sets = scratch.store(_distinct_candidate_sets(profiles))
        postings = scratch.store(_build_prefix_index(sets))
        singleton_roots = sets.selectExpr("digest", "digest AS root")
        candidates = _cross_component_pairs(
            postings, singleton_roots, similarity, scratch
        )
        pairs = _verified(
            candidates.union(_pivot_pairs(postings, similarity)), sets, similarity
        )

        classes = (
            profiles.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        for side in ("one", "other"):
            pairs = pairs.join(classes.toDF(f"{side}_digest", side), f"{side}_digest")
        pairs = pairs.selectExpr(
            "least(one, other) AS class_id",
            "greatest(one, other) AS other_id",
            "similarity",
        )
        members = join_summary(
            profiles.select("doc_id", "digest"), classes, ["digest"], "left"
        )
        members = members.selectExpr("doc_id", "coalesce(first, doc_id) AS class_id")
        return SimilarityJoinResult(scratch.result(members), scratch.result(pairs))


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicates.

    Each text is ASCII-lowercased and represented by its set of distinct shingles; a text shorter
    than the shingle width forms a single shingle. Null, empty and blank texts have an empty set and
    never match. Duplicate rows match each other. Shingles are compared by 64-bit hash and sets by
    128-bit digest. The similarity threshold is inclusive. Long texts are not truncated, other
    columns are ignored, and an empty input returns no rows.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in
    the component, null only if all are null), ``component_size`` (in rows), ``is_first`` (true for
    one document per component, the one with that id) and ``text_hash``.
    """
    with Scratch(docs.sparkSession) as scratch:
        profiles = _build_set_profiles(docs, similarity, scratch)
        roots = _find_components(
            scratch.store(_distinct_candidate_sets(profiles)), similarity, scratch
        )

        rows = join_summary(
            profiles.select(*DOCUMENT_KEY, "size", "digest"), roots, ["digest"], "left"
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
        empty_doc_key = F.when(F.col("size") == 0, sort_key)
        rows = rows.withColumns(
            {"root": F.coalesce("root", "digest"), "alone": empty_doc_key}
        )
        components = rows.groupBy("root", "alone").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("component_size")
        )
        return scratch.result(
            join_summary(rows, components, ["root", "alone"]).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.col("first.doc_id").alias("component_id"),
                "component_size",
                (F.col("first") == sort_key).alias("is_first"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Texts without words are not considered near-duplicates and are kept. Rows with the same document
    key are deduplicated.
    """
    representatives = (
        similarity_components(docs, similarity).filter("is_first").select(*DOCUMENT_KEY)
    )
    distinct_docs = first_per_key(pack_rows(docs), DOCUMENT_KEY, "text_hash")
    return join_summary(
        distinct_docs, representatives.distinct(), DOCUMENT_KEY, "left_semi"
    ).select("row.*")


def _build_set_profiles(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Compute each row's set size and digest, plus shared shingles and prefixes if it can match.

    Shingles unique to one set cannot be in an intersection, so they are omitted from ``shared`` and
    the prefixes. Most texts have only unique shingles in their rarest-first prefix.
    """
    count_fn = partial(_document_frequencies, width=similarity.shingle_words)
    prefix_schema = "".join(
        f", prefix_{order} array<long>" for order in range(similarity.orders)
    )
    with Scratch(docs.sparkSession) as counts_scratch:
        profiles = attach_corpus_counts(
            repartition_small_input(select_keyed_text(docs)), [count_fn], counts_scratch
        ).mapInArrow(
            partial(_profile_blocks, similarity=similarity),
            "doc_id long, text_hash long, size long, digest binary, shared array<long>"
            + prefix_schema,
        )
        return scratch.store(profiles)


def _shingle_sets(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and its sets as parallel document and shingle indices."""
    lengths = np.diff(block.bounds)
    bounds = sizes_to_offsets(
        np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    )
    doc_indices = segment_ids(bounds)
    # Zero-pad each text so that one shorter than the shingle width still forms a full shingle.
    padded = np.insert(block.words, np.repeat(block.bounds[1:], width - 1), 0)
    hashes = padded
    for offset in range(1, width):
        hashes = extend(hashes[:-1], padded[offset:])
    starts = (
        block.bounds[doc_indices]
        + doc_indices * (width - 1)
        + segment_positions(bounds)
    )
    shingles, shingle_ids = np.unique(hashes[starts], return_inverse=True)
    packed_pairs = np.sort(doc_indices << 32 | shingle_ids)
    packed_pairs = packed_pairs[run_bounds(packed_pairs)[:-1]]
    return shingles, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _document_frequencies(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_ids = _shingle_sets(block, width)
    return shingles, np.bincount(shingle_ids, minlength=len(shingles))


def _profile_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block, (frequencies,) in iter_counted_blocks(batches, 1):
        shingles, doc_indices, shingle_ids = _shingle_sets(
            block, similarity.shingle_words
        )
        shingles, frequencies = shingles[shingle_ids], frequencies[shingle_ids]
        sizes = np.bincount(doc_indices, minlength=len(block.documents))
        bounds = sizes_to_offsets(sizes)
        digests = np.stack(
            [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)],
            axis=1,
        )

        prefix_sizes = sizes * (100 - similarity.percent) // 100 + 1
        is_candidate = segment_sums(frequencies == 1, bounds) < prefix_sizes
        shingles, frequencies, doc_indices = (
            column[is_candidate[doc_indices]]
            for column in (shingles, frequencies, doc_indices)
        )
        bounds = sizes_to_offsets(sizes * is_candidate)
        is_shared = frequencies > 1
        profile = {
            **{name: block.documents[name] for name in DOCUMENT_KEY},
            "size": sizes,
            "digest": pa.array(map(bytes, digests), pa.binary()),
            "shared": to_lists(
                shingles[is_shared], sizes_to_offsets(segment_sums(is_shared, bounds))
            ),
        }
        in_prefix = segment_positions(bounds) < prefix_sizes[doc_indices]
        for order in range(similarity.orders):
            sort_keys = (
                [extend(shingles, np.uint64(order))]
                if order
                else [shingles, frequencies]
            )
            sort_indices = np.lexsort([*sort_keys, doc_indices])
            in_shared_prefix = in_prefix & is_shared[sort_indices]
            profile[f"prefix_{order}"] = to_lists(
                shingles[sort_indices[in_shared_prefix]],
                sizes_to_offsets(segment_sums(in_shared_prefix, bounds)),
            )
        yield pa.record_batch(profile)


def _distinct_candidate_sets(profiles: DataFrame) -> DataFrame:
    candidate_sets = profiles.filter(F.size("shared") > 0).drop(*DOCUMENT_KEY)
    return first_per_key(candidate_sets, ["digest"], "size")


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``digest`` and ``root`` for each set connected to a set with a smaller digest."""
    postings = scratch.store(_build_prefix_index(sets))
    pivot_edges = _verified(_pivot_pairs(postings, similarity), sets, similarity)
    roots = connected_components(pivot_edges.drop("similarity")).toDF("digest", "root")
    cross_edges = _verified(
        _cross_component_pairs(postings, roots, similarity, scratch), sets, similarity
    )
    return connected_components(roots.union(cross_edges.drop("similarity"))).toDF(
        "digest", "root"
    )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index of the shingles that occur in more than one rarest-first prefix.

    Each posting pairs a non-pivot set with the shingle's pivot. ``rest`` is the set's suffix length,
    including the current shingle. The pivot is the set with the longest suffix relative to its
    size, which is the least edited member of a near-duplicate cluster.
    """
    prefixes = sets.select(
        "digest", "size", F.size("shared").alias("n_shared"), F.posexplode("prefix_0")
    )
    suffix_size = F.col("n_shared") - F.col("pos")
    posting = F.struct(
        (suffix_size / F.col("size")).alias("share"),
        "digest",
        "size",
        suffix_size.alias("rest"),
    )
    postings = prefixes.select(F.col("col").alias("shingle"), posting.alias("own"))
    buckets = postings.groupBy("shingle").agg(
        F.max("own").alias("pivot"), F.count("*").alias("n_sets")
    )
    return join_summary(postings, buckets.filter("n_sets > 1"), ["shingle"]).filter(
        "own != pivot"
    )


def _passes_positional_filter(
    one: str, other: str, similarity: SimilarityConfig
) -> Column:
    """Return whether the shorter suffix is long enough to meet the similarity threshold.

    At the first shingle two sets share, that length is an upper bound on their overlap.
    """
    max_overlap = F.least(f"{one}.rest", f"{other}.rest")
    return similarity.reached(max_overlap, F.col(f"{one}.size"), F.col(f"{other}.size"))


def _pivot_pairs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    candidates = postings.filter(_passes_positional_filter("own", "pivot", similarity))
    return candidates.select("own.digest", "pivot.digest")


def _cross_component_pairs(
    postings: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate pairs whose sets belong to different components.

    At least one set in each pair is outside the pivot's component.
    """
    for side in ("own", "pivot"):
        postings = postings.withColumn("digest", F.col(f"{side}.digest"))
        postings = join_summary(postings, roots, ["digest"], "left")
        postings = postings.withColumn(
            f"{side}_root", F.coalesce("root", "digest")
        ).drop("root")
    labeled_postings = scratch.store(
        postings.select(
            "shingle",
            "own",
            F.col("own_root").alias("root"),
            (F.col("own_root") != F.col("pivot_root")).alias("is_outside"),
            F.ceil(F.col("n_sets") / _SETS_PER_SALT).alias("salts"),
        )
    )
    salted_postings = labeled_postings.withColumn(
        "salt", F.pmod(F.xxhash64("own.digest"), "salts")
    )
    replicated_postings = labeled_postings.filter("is_outside").selectExpr(
        "shingle",
        "own AS other",
        "root AS other_root",
        "explode(sequence(0L, salts - 1)) AS salt",
    )
    return (
        salted_postings.join(replicated_postings, ["shingle", "salt"])
        .filter("NOT is_outside OR root < other_root")
        .filter(_passes_positional_filter("own", "other", similarity))
        .select("own.digest", "other.digest")
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the digest pairs that pass the remaining prefix filters and the exact Jaccard check."""
    profile = F.struct(*sets.drop("digest", "prefix_0").columns)
    pairs = candidates.toDF("one_digest", "other_digest").distinct()
    for side in ("one", "other"):
        side_sets = sets.select(
            F.col("digest").alias(f"{side}_digest"), profile.alias(side)
        )
        pairs = pairs.join(side_sets, f"{side}_digest")
    for order in range(1, similarity.orders):
        pairs = pairs.filter(
            F.arrays_overlap(f"one.prefix_{order}", f"other.prefix_{order}")
        )
    overlap = F.size(F.array_intersect("one.shared", "other.shared"))
    matches = pairs.filter(
        similarity.reached(overlap, F.col("one.size"), F.col("other.size"))
    )
    jaccard = overlap / (F.col("one.size") + F.col("other.size") - overlap)
    return matches.select("one_digest", "other_digest", jaccard.alias("similarity"))
