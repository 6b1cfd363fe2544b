"""Deduplicate passages across a corpus using content-defined chunking.

Chunks are deduplicated by digest, keeping the first occurrence by ``doc_id`` and position. A run of
duplicate chunks marks a repeated passage but misses its ends, because the boundary chunks include
other words. Each run is therefore extended while its surrounding words match those around the
first occurrences, and is removed if it reaches ``min_words``. Short common phrases are kept.

A first occurrence may be only an excerpt of a passage that later texts share in full. To handle
this, windows of ``min_words`` around each run that no first occurrence covers are also
deduplicated by digest, which compares the later occurrences with each other.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropmart.llm.arrays import (
    SMALL_BLOCK_BYTES,
    extend,
    tokenize,
    split_batches,
    segment_ids,
    to_lists,
    word_hashes,
)
from dropmart.llm.chunking import chunk_documents
from dropmart.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    pack_rows,
    select_keyed_text,
    repartition_small_input,
    replace_text,
    split_words,
)
from dropmart.operators.joins import join_summary
from dropmart.sources.folders import Scratch

MIN_WORDS = 50
RADIUS = 3

# Complete chunks cover all but about 15 words of a passage, so a run shorter than this fraction
# of the minimum length is a short phrase rather than the interior of a passage.
_MIN_RUN_FRACTION = 0.16

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def deduplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's text without passages that occur earlier in it or in an earlier document.

    Passages are compared word by word, ignoring whitespace. Texts with nothing to remove,
    including null or empty ones, are returned unchanged. Duplicate rows count as one document and
    are not deduplicated against each other. Null ids sort last, and ties on id are broken by text
    hash. A long run of one repeated phrase duplicates itself, so the phrase is kept at most once.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.

    The output columns are ``doc_id``, ``text``, ``removed_words`` and ``removed``. The last lists
    the removed spans as zero-based word offsets into the original: ``start`` and exclusive ``end``.
    """
    return _remove_duplicate_spans(
        docs.select("doc_id", "text"), min_words, radius
    ).select("doc_id", "text", "removed_words", "removed")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Remove duplicate passages, keeping all columns. Rows that lose every word are dropped."""
    is_unchanged = F.col("removed_words") == 0
    row = F.when(is_unchanged, F.col("row")).otherwise(
        replace_text(F.col("row"), F.col("text"), docs)
    )
    # Use a generator because a filter would make Spark compute the new text twice.
    retained_rows = F.when(is_unchanged | (F.col("text") != ""), F.array(row))
    return _remove_duplicate_spans(docs, min_words, radius).select(
        F.inline(retained_rows)
    )


def _remove_duplicate_spans(docs: DataFrame, min_words: int, radius: int) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        duplicate_chunks = _find_duplicate_chunks(
            scratch.store(chunk_documents(docs, radius)), scratch
        )
        segments = scratch.store(
            _find_run_segments(duplicate_chunks, _MIN_RUN_FRACTION * min_words)
        )
        source_context = scratch.store(_fetch_source_context(docs, segments, min_words))
        runs = scratch.store(
            join_summary(segments, source_context, ["source", "source_span"])
            .groupBy(*DOCUMENT_KEY, "run")
            .agg(
                F.collect_list(F.struct("start", "end", "before", "after")).alias(
                    "pieces"
                )
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_list("pieces").alias("runs"))
        )
        extended = scratch.store(_extend_matches(docs, runs, min_words))
        duplicate_windows = _find_duplicate_chunks(extended, scratch).select(
            *DOCUMENT_KEY, "start", "end"
        )
        duplicate_spans = scratch.result(
            duplicate_windows.union(
                extended.select(*DOCUMENT_KEY, F.inline("passages"))
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(_merge_spans(F.collect_set(F.struct("start", "end"))).alias("removed"))
        )
    removed = F.col("removed")
    return (
        join_summary(
            pack_rows(docs), _with_hash_join_hint(duplicate_spans), DOCUMENT_KEY, "left"
        )
        .withColumn("removed", F.coalesce(removed, F.array().cast(_SPANS_SCHEMA)))
        .select(
            "doc_id",
            "row",
            F.when(F.size(removed) > 0, _remove_spans(F.col("row.text"), removed))
            .otherwise(F.col("row.text"))
            .alias("text"),
            F.expr(
                "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
            ).alias("removed_words"),
            removed,
        )
    )


def _with_hash_join_hint(spans: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to stream the texts; a sort-merge join would buffer them to sort."""
    return spans.hint("shuffle_hash")


def _find_duplicate_chunks(chunked: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each chunk whose digest occurs earlier, along with its ``first`` occurrence."""
    digests = chunked.select(F.explode("digests").alias("digest"))
    duplicate_digests = scratch.store(
        digests.groupBy("digest").count().filter("count > 1").drop("count")
    )
    chunks = chunked.select(
        *DOCUMENT_KEY, "starts", "ends", F.posexplode("digests")
    ).selectExpr(
        *DOCUMENT_KEY,
        "col AS digest",
        "int(starts[pos]) AS start",
        "int(ends[pos]) AS end",
    )
    occurrences = scratch.store(chunks.join(duplicate_digests, "digest", "left_semi"))
    position = F.struct(
        F.isnull("doc_id"), F.struct(*DOCUMENT_KEY).alias("document"), "start"
    )
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(position).alias("first")
    )
    return join_summary(occurrences, first_occurrences, ["digest"]).filter(
        position != F.col("first")
    )


def _find_run_segments(duplicate_chunks: DataFrame, min_run_words: float) -> DataFrame:
    """Split runs of at least ``min_run_words`` into segments that each match one source span."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    chunk_words = F.col("end") - F.col("start")
    alignment = F.struct("source", "shift")
    chunks = (
        duplicate_chunks.selectExpr(
            "*", "first.document AS source", "first.start - start AS shift"
        )
        # Gaps and islands: the number of preceding non-duplicate words is constant within a run.
        .withColumn("run", F.col("end") - F.sum(chunk_words).over(doc_window))
        .withColumn("jumps", alignment != F.lag(alignment).over(doc_window))
        .withColumn("piece", F.count_if("jumps").over(doc_window))
    )
    run_words = F.sum(chunk_words).over(Window.partitionBy(*DOCUMENT_KEY, "run"))
    return (
        chunks.withColumn("run_words", run_words)
        .filter(F.col("run_words") >= min_run_words)
        .groupBy(*DOCUMENT_KEY, "run", "source", "shift", "piece")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn(
            "source_span", _span(F.expr("start + shift"), F.expr("end + shift"))
        )
    )


def _fetch_source_context(
    docs: DataFrame, segments: DataFrame, context_size: int
) -> DataFrame:
    """Fetch the words ``before`` (in reverse order) and ``after`` each first occurrence.

    Each span is fetched once, regardless of how many documents repeat it.
    """
    source_spans = _with_hash_join_hint(
        segments.groupBy("source").agg(F.collect_set("source_span").alias("spans"))
    )
    sources = (
        select_keyed_text(docs)
        .withColumn("source", F.struct(*DOCUMENT_KEY))
        .join(source_spans, "source")
    )
    spans = sources.withColumn("words", split_words("text")).select(
        "source", "words", F.explode("spans").alias("source_span")
    )
    start = F.col("source_span.start")
    end = F.col("source_span.end")
    n_before = F.least(start, F.lit(context_size))
    return spans.select(
        "source",
        "source_span",
        F.concat_ws(
            " ", F.reverse(F.slice("words", start - n_before + 1, n_before))
        ).alias("before"),
        F.concat_ws(" ", F.slice("words", end + 1, context_size)).alias("after"),
    ).distinct()


def _extend_matches(docs: DataFrame, runs: DataFrame, min_words: int) -> DataFrame:
    """Extend runs in both directions while their words match the source context.

    Returns one row per document with runs, holding its boundary windows and, as ``passages``, the
    extended runs that reach ``min_words``.
    """
    words = F.col("words")

    def count_matching_words(context: Column, start_pos: Column, step: int) -> Column:
        match_flags = F.transform(
            F.split(context, " "),
            lambda word, offset: word.eqNullSafe(
                F.get(words, start_pos + step * offset)
            ),
        )
        return (
            F.array_position(F.array_append(match_flags, False), False).cast("int") - 1
        )

    def extend_segment(segment: Column) -> Column:
        start = segment.start - count_matching_words(
            segment.before, segment.start - 1, -1
        )
        return _span(
            start, segment.end + count_matching_words(segment.after, segment.end, 1)
        )

    spans = F.transform(
        "matches", lambda run: _span(F.array_min(run.start), F.array_max(run.end))
    )
    return (
        join_summary(
            repartition_small_input(select_keyed_text(docs)), runs, DOCUMENT_KEY
        )
        .withColumn("words", split_words("text"))
        .withColumn(
            "matches", F.transform("runs", lambda run: F.transform(run, extend_segment))
        )
        .select(
            *DOCUMENT_KEY,
            F.filter(spans, lambda span: span.end - span.start >= min_words).alias(
                "passages"
            ),
            "text",
            F.flatten("matches").alias("matches"),
        )
        .mapInArrow(
            partial(_find_boundary_windows, width=min_words),
            f"doc_id long, text_hash long, passages {_SPANS_SCHEMA}, "
            "digests array<long>, starts array<long>, ends array<long>",
        )
    )


def _find_boundary_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield, as chunks, windows that overlap a text's ``matches`` but are not contained in any."""
    for batch in split_batches(batches, most_bytes=SMALL_BLOCK_BYTES):
        words = tokenize(batch["text"])
        hashes = word_hashes(words)
        row_indices = pc.list_parent_indices(batch["matches"]).to_numpy()
        min_start, max_start = (
            words.bounds[row_indices],
            words.bounds[row_indices + 1] - width,
        )
        start, end = (
            min_start + field.to_numpy()
            for field in batch["matches"].flatten().flatten()
        )
        overlapping = np.maximum(start - width + 1, min_start), np.minimum(
            end, max_start + 1
        )
        contained = start, end - width + 1
        starts = np.flatnonzero(
            _covered(*overlapping, len(hashes)) & ~_covered(*contained, len(hashes))
        )
        digests = reduce(extend, (hashes[starts + offset] for offset in range(width)))
        bounds = np.searchsorted(starts, words.bounds)
        starts -= words.bounds[segment_ids(bounds)]
        yield (
            batch.drop_columns(["text", "matches"])
            .append_column("digests", to_lists(digests, bounds))
            .append_column("starts", to_lists(starts, bounds))
            .append_column("ends", to_lists(starts + width, bounds))
        )


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any of the ranges."""
    start_counts, end_counts = (
        np.bincount(pos[starts < ends], minlength=size + 1) for pos in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge overlapping or adjacent ones."""

    def merge(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = _span(last.start, F.greatest(last.end, span.end))
        return F.when(
            span.start <= last.end,
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span),
        ).otherwise(F.array_append(acc, span))

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_SCHEMA), merge)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` and their trailing whitespace, then trim the result."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.octet_length(text))

    def concat_remaining(tokens: Column) -> Column:
        parts = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return F.concat_ws("", F.flatten(parts))

    tokens = F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    return F.btrim(
        F.transform(F.array(tokens), concat_remaining)[0], F.lit(" \t\n\v\f\r")
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
