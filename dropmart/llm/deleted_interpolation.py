"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = weight[n, bucket(c(h))] * c(h w) / c(h) + (1 - that weight) * P_{n-1}(w | h')

``P_0`` is uniform over the training vocabulary plus one unknown token. Contexts are bucketed by
count on a log scale, and an unseen context has weight 0.

The weights are fitted by expectation-maximisation (EM) on leave-one-out counts: each training
document is subtracted from the counts and predicted from the rest. Tokens with the same buckets and
quantized estimates are aggregated into a histogram whose size depends only on the logarithm of the
corpus size, so the EM iterations use every training token without another pass over the data.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.arrays import segment_ids, run_bounds, segment_sums
from dropmart.llm.counting import (
    DocumentBlock,
    attach_corpus_counts,
    iter_counted_blocks,
)
from dropmart.llm.documents import repartition_small_input
from dropmart.llm.ngrams import ngrams_by_order, append_end_tokens
from dropmart.sources.folders import Scratch

MAX_ORDER = 4

# A histogram cell packs a context bucket and a quantized log estimate for each order.
_BUCKET_BITS, _LEVEL_BITS = 5, 7
_LEVELS_PER_OCTAVE = 2

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


class ScoringResult(NamedTuple):
    """Document scores and the fitted interpolation weights, indexed by order and bucket."""

    scores: DataFrame
    weights: np.ndarray


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training data."""

    texts: int
    tokens: int
    distinct_tokens: int


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> ScoringResult:
    """Train on the rows where ``held_out`` is not true, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. A null or empty text has only the end
    token. Every input row is counted and scored, including duplicates and rows with a null id. With
    no training rows, the unknown token has probability 1, so all scores are 0. Long texts are not
    truncated, other columns are ignored, and an empty input returns no rows.

    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram
    baseline), ``score`` (log10 probability under the model) and ``perplexity``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}: {order}")
    rows = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    count_fns = [partial(_count_training_ngrams, n=n) for n in range(1, order + 1)]
    with Scratch(docs.sparkSession) as scratch:
        counted_blocks = attach_corpus_counts(
            repartition_small_input(rows), count_fns, scratch
        )
        training_docs = counted_blocks.select(F.inline("documents")).filter(
            "NOT held_out"
        )
        n_docs, n_words = training_docs.agg(
            F.count("*"), F.zeroifnull(F.sum("n_words"))
        ).first()
        cells = counted_blocks.mapInArrow(
            partial(
                _build_leave_one_out_histogram,
                order=order,
                corpus=_CorpusStats(n_docs, n_words + n_docs, 0),
            ),
            "cell long, tokens long, types double",
        )
        histogram = scratch.store(
            cells.groupBy("cell").sum("tokens", "types").toDF(*cells.columns)
        )
        vocab_size = histogram.agg(F.sum("types")).first()[0] or 0
        corpus = _CorpusStats(n_docs, n_words + n_docs, round(vocab_size))
        weights = _fit_weights(
            histogram.select("cell", "tokens").toArrow(), order, corpus
        )
        scores = counted_blocks.mapInArrow(
            partial(_score_batches, weights=weights, corpus=corpus),
            f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean,"
            "n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
        perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
        return ScoringResult(
            scratch.result(scores.withColumn("perplexity", perplexity)), weights
        )


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Bucket context counts on a log scale: 0 -> 0, 1 -> 1, 2-4 -> 2, 5-16 -> 3, and so on."""
    return np.where(
        counts > 0, np.ceil(np.log2(np.maximum(counts, 1)) / 2) + 1, 0
    ).astype(np.int64)


def _training_mask(block: DocumentBlock, bounds: np.ndarray) -> np.ndarray:
    return np.repeat(
        ~block.documents["held_out"].to_numpy(zero_copy_only=False), np.diff(bounds)
    )


def _count_training_ngrams(
    block: DocumentBlock, n: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens, bounds = append_end_tokens(block.words, block.bounds)
    keys = ngrams_by_order(tokens, bounds, n)[-1].keys
    distinct_keys, counts = np.unique(keys, return_counts=True)
    held_out_keys, held_out_counts = np.unique(
        keys[~_training_mask(block, bounds)], return_counts=True
    )
    counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
    return distinct_keys, counts


def _index_ngrams(
    block: DocumentBlock, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order n-gram indices into the block's sorted distinct keys, and document bounds."""
    tokens, bounds = append_end_tokens(block.words, block.bounds)
    ngrams = ngrams_by_order(tokens, bounds, order)
    return [np.unique(ngram.keys, return_inverse=True)[1] for ngram in ngrams], bounds


def _iter_mle_estimates(
    counts: list[np.ndarray], bounds: np.ndarray, n_docs: int, n_tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tokens' context buckets and maximum-likelihood estimates for each order.

    Every word is followed by a token, so a context's count equals that of the lower-order n-gram
    at the previous position.
    """
    context_counts = n_tokens
    for ngram_counts in counts:
        yield context_bucket(context_counts), ngram_counts / np.maximum(
            context_counts, 1
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[bounds[:-1]] = n_docs


def _count_within_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Count the occurrences of each token's n-gram within the same document."""
    sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(run_bounds(sorted_keys >> 32, doc_indices[positions]))
    counts = np.empty_like(ngram_ids)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _build_leave_one_out_histogram(
    batches: Iterator[pa.RecordBatch], order: int, corpus: _CorpusStats
) -> Iterator[pa.RecordBatch]:
    """Yield per-block histograms of the training tokens' leave-one-out estimates.

    Each token adds 1 / c(w) to ``types``, so that column sums to the vocabulary size.
    """
    for block, corpus_counts in iter_counted_blocks(batches, order):
        ngram_ids, bounds = _index_ngrams(block, order)
        doc_indices, is_training = segment_ids(bounds), _training_mask(block, bounds)
        loo_counts = [
            totals[ids] - _count_within_document(ids, doc_indices)
            for totals, ids in zip(corpus_counts, ngram_ids)
        ]
        loo_n_tokens = (corpus.tokens - np.diff(bounds))[doc_indices]
        cells = np.zeros(len(doc_indices), np.int64)
        for bucket, estimate in _iter_mle_estimates(
            loo_counts, bounds, corpus.texts - 1, loo_n_tokens
        ):
            neg_log_prob = -np.log2(
                estimate, out=np.zeros(len(doc_indices)), where=estimate > 0
            )
            level = np.rint(neg_log_prob * _LEVELS_PER_OCTAVE).astype(np.int64) + (
                estimate > 0
            )
            cells = (cells << _BUCKET_BITS | bucket) << _LEVEL_BITS | level
        tokens = pa.table(
            {
                "cell": cells[is_training],
                "types": 1 / corpus_counts[0][ngram_ids[0][is_training]],
            }
        )
        histogram = tokens.group_by("cell", use_threads=False).aggregate(
            [([], "count_all"), ("types", "sum")]
        )
        histogram = histogram.select(["cell", "count_all", "types_sum"])
        yield from histogram.rename_columns(["cell", "tokens", "types"]).to_batches()


def _fit_weights(histogram: pa.Table, order: int, corpus: _CorpusStats) -> np.ndarray:
    cells, token_counts = (
        column.to_numpy() for column in histogram.sort_by("cell").columns
    )
    buckets, estimates = [], []
    for _ in range(order):
        cells, level = np.divmod(cells, 1 << _LEVEL_BITS)
        cells, bucket = np.divmod(cells, 1 << _BUCKET_BITS)
        buckets.insert(0, bucket)
        estimates.insert(
            0, np.where(level > 0, np.exp2((1 - level) / _LEVELS_PER_OCTAVE), 0)
        )

    weights = np.full((order, 1 << _BUCKET_BITS), 0.5)
    weights[:, 0] = 0
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        mixtures = list(
            _interpolate_probabilities(prev_weights, zip(buckets, estimates), corpus)
        )
        residual_counts = token_counts.astype(float)
        for n in reversed(range(order)):
            expected_counts = (
                residual_counts
                * prev_weights[n, buckets[n]]
                * estimates[n]
                / mixtures[n]
            )
            expected_by_bucket, total_by_bucket = (
                np.bincount(buckets[n], counts, weights.shape[1])[1:]
                for counts in (expected_counts, residual_counts)
            )
            # A pseudocount of 1, split evenly, keeps the fitted weights strictly between 0 and 1.
            weights[n, 1:] = (expected_by_bucket + 0.5) / (total_by_bucket + 1)
            residual_counts = residual_counts - expected_counts
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _interpolate_probabilities(
    weights: np.ndarray,
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    corpus: _CorpusStats,
) -> Iterator[np.ndarray]:
    """Yield the interpolated probabilities for each order, starting with unigrams."""
    probability = 1 / (corpus.distinct_tokens + 1)
    for order_weights, (bucket, estimate) in zip(weights, estimates):
        probability = probability + order_weights[bucket] * (estimate - probability)
        yield probability


def _score_batches(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, corpus: _CorpusStats
) -> Iterator[pa.RecordBatch]:
    for block, corpus_counts in iter_counted_blocks(batches, len(weights)):
        ngram_ids, bounds = _index_ngrams(block, len(weights))
        counts = [totals[ids] for totals, ids in zip(corpus_counts, ngram_ids)]
        estimates = _iter_mle_estimates(
            counts, bounds, corpus.texts, np.array(corpus.tokens)
        )
        *_, probability = _interpolate_probabilities(weights, estimates, corpus)
        baseline_probability = (counts[0] + 1) / (
            corpus.tokens + corpus.distinct_tokens + 1
        )
        yield pa.record_batch(
            {
                "doc_id": block.documents["doc_id"],
                "held_out": block.documents["held_out"],
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums(counts[0] > 0, bounds),
                "train_tokens": np.full(len(block.documents), corpus.tokens),
                "base_score": segment_sums(np.log10(baseline_probability), bounds),
                "score": segment_sums(np.log10(probability), bounds),
            }
        )
