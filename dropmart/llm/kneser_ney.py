"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) stored in a DataFrame.

    P_n(w | h) = (a(h w) - D_n[a(h w)]) / a(h) + backoff(h) * P_{n-1}(w | h')

``a`` is the raw count at the highest order and the number of distinct left extensions below it.
``D_n`` has three discounts, for counts of 1, 2 and 3+, and ``backoff`` is the discounted mass.

The logarithm of this recursion telescopes into one *term* for each known n-gram that a token ends
and each known context that it follows. A text's log-probability is therefore a sum over the join of
its n-grams with the sharded table, and no result has to be mapped back to a token position. A
fixed-size broadcast summary keeps two kinds of n-gram out of the join: Bloom filters reject many
unseen ones, and frequent ones, which would be hot keys, have their terms stored in the summary.

Nothing is pruned, so a model is larger than its training text. To save disk space, records are
shuffled in packed blocks, and a large model is joined in a few *passes*, each over a subset of the
keys. In training, an n-gram is assigned to a pass by its second-to-last word, which it shares with
its suffix and with all n-grams of the same context. Each pass therefore needs only its own counts
and deletes them after use.
An n-gram is represented by the keys of its *context* ``h`` and its *suffix* ``h' w``.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, partial, reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.llm.arrays import (
    SMALL_BLOCK_BYTES,
    extend,
    tokenize,
    from_binary,
    split_batches,
    sizes_to_offsets,
    segment_ids,
    run_bounds,
    segment_sums,
    to_binary,
    word_hashes,
)
from dropmart.llm.documents import repartition_small_input
from dropmart.llm.ngrams import NO_CONTEXT, START, append_end_tokens
from dropmart.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    map_packed_blocks,
    map_shards,
    pack_records,
    unpack_records,
)
from dropmart.operators.joins import join_summary
from dropmart.sources.folders import Scratch

# Terms are fixed-point numbers so that their sum does not depend on the order of addition.
_UNITS_PER_NAT = 1 << 24

# The summary has 2**_SLOT_BITS slots of 24 bytes each, regardless of model size.
_SLOT_BITS = 20
_FILTER_SHIFTS = (0, 6, 12)
_SUMMARY_SHARD = -1

# Sizes are in bytes of training text. Each pass rereads the texts being scored.
_BYTES_PER_PACKED_BLOCK = 32 << 10
_MAX_BYTES_PER_SHARD = 4 << 20
_BYTES_PER_PASS = 32 << 20
_MAX_PASSES = 3
_MIN_RANGES = 3

# Lookup results for this many consecutive texts are shuffled back to the same shard.
_TEXTS_PER_SHARD = 4096

_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_Batches = Iterator[pa.RecordBatch]
_Chunks = Iterator[np.ndarray]


class Sharding(NamedTuple):
    """Range partitioning of the key space into passes, and of each pass into slot ranges.

    Each range is a shard, so records that are sorted by key are also sorted by shard.
    """

    ranges: int
    passes: int

    def pass_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the pass number of each key."""
        return (keys >> 32) * self.passes >> 32

    def slot_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot index in the summary of its pass."""
        return (self._places(keys) & (1 << _SLOT_BITS) - 1).view(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID of each key."""
        return self._places(keys) * self.ranges >> _SLOT_BITS

    def in_pass(self, blocks: DataFrame, number: int) -> DataFrame:
        """Filter packed blocks to those of the given pass."""
        first_shard = number * self.ranges
        return blocks.filter(
            F.col("shard").between(first_shard, first_shard + self.ranges - 1)
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self.passes >> 32 - _SLOT_BITS


class KneserNeyModel(NamedTuple):
    """A trained model, holding the log-probability terms of all folds.

    Attributes:
        terms: Packed blocks of key, term, training frequency and, for unigrams, probability as a
            float. Terms with the same key are additive.
        token_terms: For each fold, the term of the empty context, which applies to every token.
    """

    terms: DataFrame
    token_terms: list[int]
    order: int
    sharding: Sharding


class _OrderStats(NamedTuple):
    """Per-fold discounts, total count, discounted mass and distinct n-gram count of one order."""

    discounts: np.ndarray
    total: np.ndarray
    freed: np.ndarray
    distinct: np.ndarray


def train(
    texts: DataFrame, order: int = 3, scratch: Scratch | None = None
) -> KneserNeyModel:
    """Train a model on the full ``text`` column for each ``fold``, a small zero-based integer.

    Tokens are the words, with ASCII letters lowercased, plus an end token. The model remains valid
    until ``scratch`` is closed or, if none is given, until the application ends.
    """
    spark = texts.sparkSession
    persist = (scratch or Scratch(spark)).store
    with Scratch(spark) as count_scratch:
        with Scratch(spark) as text_scratch:
            texts = text_scratch.store(texts.select("text", "fold"))
            sharding, counts, order_counts = _sharding(texts), {}, None
            for n in range(order, 0, -1):
                counts[n] = _count_ngrams(
                    repartition_small_input(texts),
                    n,
                    order_counts,
                    sharding,
                    count_scratch,
                )
                order_counts = reduce(DataFrame.union, counts[n])

        stats = _collect_order_stats(counts)
        oov_prob = stats[1].freed / stats[1].total / (stats[1].distinct + 1)
        terms = unigram_terms = persist(
            map_packed_blocks(
                order_counts, partial(_unigram_terms, stats[1], oov_prob, sharding)
            )
        )
        for pass_id in range(sharding.passes):
            with Scratch(spark) as pass_scratch:
                lower_terms = unigram_terms
                for n in range(2, order + 1):
                    pass_terms = _build_pass_terms(
                        counts[n][pass_id], lower_terms, stats[n], n, order, sharding
                    )
                    if n < order:
                        lower_terms = pass_scratch.store(pass_terms)
                    else:
                        terms = terms.union(persist(pass_terms))
                    count_scratch.drop_part(counts[n][pass_id])
    return KneserNeyModel(
        terms, _to_fixed_point(np.log(oov_prob)).tolist(), order, sharding
    )


def log_probabilities(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``log_probability`` under the model of its ``fold``.

    A fold with no training text assigns probability 1 to every text. ``texts`` is evaluated once
    per model pass.
    """
    passthrough_cols = texts.drop("text").columns
    texts = texts.withColumn("_text", F.xxhash64("text", "fold"))
    with Scratch(texts.sparkSession) as scratch:
        passes = range(model.sharding.passes)
        scores, *remaining_scores = (
            _sum_pass_terms(texts, model, pass_id, scratch) for pass_id in passes
        )
        for pass_scores in remaining_scores:
            pass_sums = pass_scores.groupBy("_text").agg(F.max("_sum").alias("_more"))
            scores = join_summary(scores, pass_sums, ["_text"]).withColumn(
                "_sum", F.expr("_sum + _more")
            )
            scores = scores.drop("_more")
        token_terms = F.array(
            *(F.lit(term).cast("bigint") for term in model.token_terms)
        )
        token_term = F.zeroifnull(F.get(token_terms, F.col("fold").cast("int")))
        total = F.col("_sum") + F.col("n_tokens") * token_term
        return scratch.result(
            scores.select(
                *passthrough_cols,
                "n_tokens",
                (total / _UNITS_PER_NAT).alias("log_probability"),
            )
        )


def discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the three discounts of one order, falling back to defaults on sparse data."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _sharding(texts: DataFrame) -> Sharding:
    """Choose the number of shards and passes from the size of the training text.

    Every shard sends a block to every other, so the shard count is the square root of the target
    block count. It is raised only if a shard would otherwise exceed a task's memory.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        isqrt(text_bytes // _BYTES_PER_PACKED_BLOCK), text_bytes // _MAX_BYTES_PER_SHARD
    )
    n_passes = min(text_bytes // _BYTES_PER_PASS + 1, _MAX_PASSES)
    return Sharding(max(n_shards // n_passes, _MIN_RANGES), n_passes)


class _NGrams(NamedTuple):
    """Hashes of the n-gram ending at each token, and of each text's padding of n start tokens."""

    keys: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    paddings: np.ndarray


def _hash_ngrams_by_fold(
    batch: pa.RecordBatch, order: int
) -> tuple[list[_NGrams], np.ndarray]:
    """Return the n-gram hashes of orders 1 to ``order``, seeded by fold, and the text offsets."""
    words = tokenize(batch["text"], lower=True)
    tokens, bounds = append_end_tokens(word_hashes(words), words.bounds)
    empty_contexts = extend(batch["fold"].to_numpy().astype(np.uint64), NO_CONTEXT)
    contexts = np.repeat(empty_contexts, np.diff(bounds))
    grams = [
        _NGrams(
            extend(contexts, tokens), contexts, tokens, extend(empty_contexts, START)
        )
    ]
    for _ in range(1, order):
        keys, _, _, paddings = grams[-1]
        contexts = np.roll(keys, 1)
        contexts[bounds[:-1]] = paddings
        grams.append(
            _NGrams(extend(contexts, keys), contexts, keys, extend(paddings, paddings))
        )
    return grams, bounds


def _count_ngrams(
    texts: DataFrame,
    n: int,
    higher_counts: DataFrame | None,
    sharding: Sharding,
    output_scratch: Scratch,
) -> list[DataFrame]:
    """Compute each distinct n-gram's context, suffix, fold, frequency and adjusted count ``a``.

    Returns one DataFrame per pass, in which n-grams with the same context are contiguous in one
    block of their *owner* shard. Unigrams all share one context, so they are spread over all shards
    instead. ``higher_counts`` holds the counts of order ``n + 1``.
    """

    def get_owner_shards(grams: list[_NGrams], indices: np.ndarray) -> np.ndarray:
        if n == 1:
            return sharding.of(grams[0].keys[indices])
        range_ids = sharding.of(grams[-1].contexts[indices]) % sharding.ranges
        return (
            sharding.pass_of(grams[1].contexts[indices]) * sharding.ranges + range_ids
        )

    def pre_aggregate(batches: _Batches) -> _Batches:
        for batch in split_batches(batches, most_bytes=2 * SMALL_BLOCK_BYTES):
            grams, bounds = _hash_ngrams_by_fold(batch, n)
            keys, contexts, suffixes, _ = grams[-1]
            sort_idx, runs = _sorted_runs(keys)
            unique_idx = sort_idx[runs[:-1]]
            contexts, unique_idx, freqs = _sort_by_first_column(
                contexts[unique_idx], unique_idx, np.diff(runs)
            )
            folds = np.repeat(
                batch["fold"].to_numpy().astype(np.uint64), np.diff(bounds)
            )
            owners = get_owner_shards(grams, unique_idx)
            shards = owners if count_on_owner else sharding.of(keys[unique_idx])
            yield pack_records(
                shards, contexts, suffixes[unique_idx], folds[unique_idx], owners, freqs
            )

    def merge_counts(partial_counts: np.ndarray, extensions: _Chunks) -> _Batches:
        keys = extend(partial_counts[0], partial_counts[1])
        sort_idx, runs = _sorted_runs(keys)
        unique_idx = sort_idx[runs[:-1]]
        freqs = segment_sums(partial_counts[4][sort_idx], runs)
        keys = keys[unique_idx]
        adjusted = freqs if is_highest_order else np.zeros_like(freqs)
        for suffixes, count in extensions:
            np.add.at(adjusted, np.searchsorted(keys, suffixes), count)
        contexts, unique_idx, freqs, adjusted = _sort_by_first_column(
            partial_counts[0][unique_idx], unique_idx, freqs, adjusted
        )
        suffixes, folds, owners = partial_counts[1:4].take(unique_idx, axis=1)
        grams = contexts, suffixes, folds, freqs, adjusted
        yield (
            pack_records(owners, *grams)
            if count_on_owner
            else pack_records(owners, *grams, owners)
        )

    def count_left_extensions(grams: np.ndarray) -> pa.RecordBatch:
        suffixes, count = np.unique(grams[1], return_counts=True)
        return pack_records(sharding.of(suffixes), suffixes, count)

    def group_by_context(grams: np.ndarray, _: _Chunks) -> _Batches:
        *columns, owners = _sort_by_first_column(*grams)
        yield pack_records(owners, *columns)

    is_highest_order = higher_counts is None
    count_on_owner = is_highest_order or n == 1
    extensions = (
        None
        if is_highest_order
        else map_packed_blocks(higher_counts, count_left_extensions)
    )
    counts = map_shards(
        texts.mapInArrow(pre_aggregate, PACKED_BLOCK_SCHEMA), extensions, merge_counts
    )
    with Scratch(texts.sparkSession) as scratch:
        if not count_on_owner:
            # Materializing the counts releases one shuffle's files before the next shuffle starts.
            counts = map_shards(scratch.store(counts), None, group_by_context)
        return output_scratch.store_parts(
            counts, F.expr(f"shard div {sharding.ranges}"), sharding.passes
        )


def _collect_order_stats(
    counts: Mapping[int, list[DataFrame]],
) -> dict[int, _OrderStats]:
    """Collect the statistics of every order in a single query over all counts."""

    def build_histogram(grams: np.ndarray) -> pa.RecordBatch:
        _, _, folds, _, adjusted = grams.view(np.int64)
        bins = folds * 6 + np.minimum(adjusted, 5)
        bin_counts = np.bincount(bins)
        total = np.bincount(bins, adjusted).astype(np.int64)
        return pa.record_batch(
            {"cell": np.arange(len(bin_counts)), "grams": bin_counts, "total": total}
        )

    def get_order_histograms(n: int) -> DataFrame:
        order_counts = reduce(DataFrame.union, counts[n])
        histograms = map_packed_blocks(
            order_counts, build_histogram, "cell long, grams long, total long"
        )
        return histograms.withColumn("n", F.lit(n))

    by_bin = reduce(DataFrame.union, map(get_order_histograms, counts)).groupBy(
        "n", "cell"
    )
    rows = by_bin.sum("grams", "total").collect()
    return {
        n: _build_order_stats(row[1:] for row in rows if row.n == n) for n in counts
    }


def _build_order_stats(histogram: Iterable[tuple[int, int, int]]) -> _OrderStats:
    counts_of_counts = defaultdict(Counter)
    totals = Counter()
    for bin_id, grams, total in histogram:
        counts_of_counts[bin_id // 6][bin_id % 6] = grams
        totals[bin_id // 6] += total
    rows = []
    for fold in range(max(totals, default=0) + 1):
        grams, fold_discounts = counts_of_counts[fold], discounts(
            counts_of_counts[fold]
        )
        discounted_mass = sum(
            grams[count] * fold_discounts[min(count, 3) - 1] for count in range(1, 6)
        )
        rows.append(
            (fold_discounts, totals[fold] or 1, discounted_mass or 1, grams.total())
        )
    return _OrderStats(*map(np.array, zip(*rows)))


def _get_discounts(level: _OrderStats, grams: np.ndarray) -> np.ndarray:
    _, _, folds, _, adjusted = grams.view(np.int64)
    return level.discounts[folds, np.minimum(adjusted, 3) - 1]


def _unigram_terms(
    level: _OrderStats, unknown: np.ndarray, sharding: Sharding, grams: np.ndarray
) -> pa.RecordBatch:
    """Compute unigram terms: log ratios to ``unknown``, each fold's OOV probability."""
    contexts, words, folds, freqs, adjusted = grams
    odds = (adjusted - _get_discounts(level, grams)) / level.freed[folds]
    keys = extend(contexts, words)
    prob_ratio = 1 + odds * (level.distinct[folds] + 1)
    return pack_records(
        sharding.of(keys),
        keys,
        _to_fixed_point(np.log(prob_ratio)),
        freqs,
        unknown[folds] * prob_ratio,
    )


def _build_pass_terms(
    counts: DataFrame,
    shorter: DataFrame,
    level: _OrderStats,
    n: int,
    order: int,
    sharding: Sharding,
) -> DataFrame:
    """Build one pass's terms of orders 2 to ``n`` from the lower-order terms in ``shorter``."""
    odds = map_packed_blocks(counts, partial(_backoff_odds, level, n < order, sharding))
    # A pass holds only a fraction of each shard's keys, so merge several shards into one.
    join_sides = (
        side.withColumn("shard", F.col("shard") % sharding.ranges)
        for side in (shorter, odds)
    )
    ngram_terms = map_shards(*join_sides, partial(_ngram_terms, n > 2, sharding))
    return ngram_terms.union(
        map_packed_blocks(counts, partial(_context_terms, level, sharding))
    )


def _context_terms(
    level: _OrderStats, sharding: Sharding, grams: np.ndarray
) -> pa.RecordBatch:
    """Compute each context's term: its log backoff weight, assuming the next token backs off."""
    contexts, _, _, freqs, adjusted = grams
    runs = run_bounds(contexts)
    keys = contexts[runs[:-1]]
    terms = _to_fixed_point(
        np.log(
            segment_sums(_get_discounts(level, grams), runs)
            / segment_sums(adjusted, runs)
        )
    )
    return pack_records(
        sharding.of(keys), keys, terms, segment_sums(freqs, runs), np.zeros_like(terms)
    )


def _backoff_odds(
    level: _OrderStats, has_longer: bool, sharding: Sharding, grams: np.ndarray
) -> pa.RecordBatch:
    """Compute the ratio of each n-gram's mass to its context's backoff mass, sharded by suffix."""
    contexts, suffixes, _, freqs, adjusted = grams
    runs = run_bounds(contexts)
    ngram_discounts = _get_discounts(level, grams)
    context_ids = segment_ids(runs)
    discounted_mass = segment_sums(ngram_discounts, runs)[context_ids]
    backoff = (
        discounted_mass / segment_sums(adjusted, runs)[context_ids]
        if has_longer
        else np.zeros(len(discounted_mass))
    )
    odds = (adjusted - ngram_discounts) / discounted_mass
    records = _sort_by_first_column(
        suffixes, extend(contexts, suffixes), freqs, odds, backoff
    )
    return pack_records(sharding.of(records[0]), *records)


def _ngram_terms(
    hands_on: bool, sharding: Sharding, shorter: np.ndarray, grams: _Chunks
) -> _Batches:
    """Compute each known n-gram's term, which corrects for the backoff its context's term assumes.

    If ``hands_on`` is set, also emit the lower-order terms, zeroing their probabilities, which are
    no longer needed.
    """
    lower_keys, terms, freqs, probabilities = _sort_by_first_column(*shorter)
    if hands_on:
        yield pack_records(
            sharding.of(lower_keys), lower_keys, terms, freqs, np.zeros_like(lower_keys)
        )
    for chunk in grams:
        (suffixes, keys, freqs), (odds, backoff) = chunk[:3], chunk[3:].view(np.float64)
        lower_probs = probabilities[np.searchsorted(lower_keys, suffixes)].view(
            np.float64
        )
        prob_ratio = 1 + odds / lower_probs
        records = _sort_by_first_column(
            keys,
            _to_fixed_point(np.log(prob_ratio)),
            freqs,
            backoff * lower_probs * prob_ratio,
        )
        yield pack_records(sharding.of(records[0]), *records)


def _sum_pass_terms(
    texts: DataFrame, model: KneserNeyModel, number: int, output_scratch: Scratch
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and the ``_sum`` of its terms in the given pass."""
    spark = texts.sparkSession
    sharding = model.sharding
    passthrough_schema = texts.drop("text").schema
    schema = (
        StructType(passthrough_schema.fields[:])
        .add("n_tokens", "long")
        .add("known_sum", "long")
    )
    terms = sharding.in_pass(model.terms, number)
    with Scratch(spark) as scratch:
        merged = scratch.store(
            map_shards(terms, None, partial(_merge_shard_terms, sharding))
        )
        summary = spark.sparkContext.broadcast(_PassSummary(merged, sharding))
        probed = texts.mapInArrow(
            partial(_probe_summary, model.order, sharding, number, summary),
            schema.add("rare_keys", "binary"),
        )
        probed = scratch.store(
            probed.withColumn("_row", F.monotonically_increasing_id())
        )
        summary.destroy()
        requests = probed.select("_row", "rare_keys").mapInArrow(
            partial(_build_lookup_requests, sharding), PACKED_BLOCK_SCHEMA
        )
        partial_sums = map_shards(
            sharding.in_pass(merged, number), requests, _lookup_terms
        )
        rare_sums = map_shards(
            partial_sums, None, _sum_by_text, "_row long, rare_sum long"
        )
        total = F.col("known_sum") + F.zeroifnull("rare_sum")
        return output_scratch.store(
            probed.join(rare_sums, "_row", "left").select(
                *passthrough_schema.names, "n_tokens", total.alias("_sum")
            )
        )


def _merge_shard_terms(sharding: Sharding, records: np.ndarray, _: _Chunks) -> _Batches:
    """Sum a shard's terms by key and emit them in key order, followed by its summary slots."""
    keys, terms, freqs = _sort_by_first_column(*records[:3])
    starts = run_bounds(keys)[:-1]
    keys = keys[starts]
    terms = np.add.reduceat(terms, starts)
    yield pack_records(sharding.of(keys), keys, terms)

    freqs = np.maximum.reduceat(freqs, starts)
    runs = run_bounds(sharding.slot_of(keys))
    max_freq_idx = np.flatnonzero(
        freqs == np.maximum.reduceat(freqs, runs[:-1])[segment_ids(runs)]
    )
    hot_idx = max_freq_idx[np.searchsorted(max_freq_idx, runs[:-1])]
    filter_bits = np.bitwise_or.reduceat(_bloom_filter_bits(keys), runs[:-1])
    yield pack_records(
        np.full_like(hot_idx, _SUMMARY_SHARD),
        filter_bits,
        keys[hot_idx],
        terms[hot_idx],
    )


class _PassSummary:
    """The summary of one pass, broadcast as packed blocks and unpacked lazily, once per worker."""

    def __init__(self, merged: DataFrame, sharding: Sharding) -> None:
        self._parcels = (
            merged.filter(F.col("shard") == _SUMMARY_SHARD).toArrow().to_batches()
        )
        self._sharding = sharding

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros((1 << _SLOT_BITS, 3), np.uint64)
        for records in unpack_records(self._parcels):
            slots[self._sharding.slot_of(records[1])] = records.T
        del self._parcels
        return slots

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot: a 64-bit Bloom filter, the most frequent key and its term."""
        return self._slots.take(self._sharding.slot_of(keys), axis=0).T


def _probe_summary(
    order: int, sharding: Sharding, number: int, summary: Broadcast, batches: _Batches
) -> _Batches:
    """For each text, sum the terms found in the summary and list the keys that need a lookup."""
    for batch in split_batches(batches, most_bytes=SMALL_BLOCK_BYTES):
        grams, bounds = _hash_ngrams_by_fold(batch, order)
        # Apart from padding, every context has the same key as an n-gram ending one token earlier.
        key_groups = [(gram.keys, bounds) for gram in grams]
        key_groups += [(gram.paddings, np.arange(len(bounds))) for gram in grams[:-1]]
        known_sum = np.zeros(len(batch), np.uint64)
        rare_keys = []
        rare_text_ids = []
        for all_keys, all_bounds in key_groups:
            in_pass_idx = np.flatnonzero(sharding.pass_of(all_keys) == number)
            keys = all_keys[in_pass_idx]
            key_bounds = np.searchsorted(in_pass_idx, all_bounds)
            filter_bits, hot_keys, hot_terms = summary.value.of(keys)
            key_bits = _bloom_filter_bits(keys)
            is_hot = hot_keys == keys
            is_rare = ~is_hot & (filter_bits & key_bits == key_bits)
            known_sum += segment_sums(hot_terms * is_hot, key_bounds)
            rare_keys.append(keys[is_rare])
            rare_text_ids.append(segment_ids(key_bounds)[is_rare])
        text_ids = np.concatenate(rare_text_ids)
        packed_keys = to_binary(
            np.concatenate(rare_keys)[np.argsort(text_ids, kind="stable")],
            sizes_to_offsets(np.bincount(text_ids, minlength=len(batch))),
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(np.diff(bounds)))
            .append_column("known_sum", pa.array(known_sum.view(np.int64)))
            .append_column("rare_keys", packed_keys)
        )


def _build_lookup_requests(sharding: Sharding, batches: _Batches) -> _Batches:
    for batch in split_batches(batches, "rare_keys"):
        keys, bounds = from_binary(batch["rare_keys"], np.uint64)
        yield pack_records(
            sharding.of(keys), keys, batch["_row"].to_numpy()[segment_ids(bounds)]
        )


def _lookup_terms(records: np.ndarray, asked: _Chunks) -> _Batches:
    model_keys, terms = records
    for keys, row_ids in asked:
        positions = np.minimum(np.searchsorted(model_keys, keys), len(model_keys) - 1)
        is_match = model_keys[positions] == keys
        row_ids = row_ids[is_match].view(np.int64)
        matched_terms = terms[positions[is_match]].view(np.int64)
        runs = run_bounds(row_ids)
        row_ids = row_ids[runs[:-1]]
        yield pack_records(
            row_ids // _TEXTS_PER_SHARD, row_ids, segment_sums(matched_terms, runs)
        )


def _sum_by_text(answers: np.ndarray, _: _Chunks) -> _Batches:
    """Aggregate the partial sums from the model's shards into one row per text."""
    row_ids, terms = _sort_by_first_column(*answers.view(np.int64))
    runs = run_bounds(row_ids)
    yield pa.record_batch(
        {"_row": row_ids[runs[:-1]], "rare_sum": segment_sums(terms, runs)}
    )


def _sort_by_first_column(*columns: np.ndarray) -> list[np.ndarray]:
    """Sort all columns by the values of the first."""
    sort_idx = np.argsort(columns[0])
    return [column[sort_idx] for column in columns]


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the bounds of each sorted run of equal keys."""
    sort_idx = np.argsort(keys)
    return sort_idx, run_bounds(keys[sort_idx])


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS)
    )


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _UNITS_PER_NAT).astype(np.int64)
