from collections import Counter
from math import ceil, log2, log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropmart.llm.deleted_interpolation import score_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split,
    with_clashing_columns,
    words,
)
from tests.rows import collect_sorted

ORDERS = (1, 2, 3)


def phrase_corpus():
    rng = Random(7)
    phrases = [" ".join(words(rng, 4)).title() for _ in range(60)]
    return [
        (n, " ".join(rng.choices(phrases, k=12))) for n in range(120)
    ] + edge_case_rows()


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 5 == 2


def token_ngrams(text):
    """Return, for each token, the n-gram of each order that ends at that token."""
    tokens = ["<s>", "<s>", *split(text, lower=True), "</s>"]
    return [
        [tuple(tokens[end - n : end]) for n in ORDERS]
        for end in range(3, len(tokens) + 1)
    ]


def count(texts):
    all_ngrams = [
        ngram for text in texts for ngrams in token_ngrams(text) for ngram in ngrams
    ]
    return Counter(all_ngrams), Counter(ngram[:-1] for ngram in all_ngrams)


def bucket(context_count):
    return ceil(log2(context_count) / 2) + 1 if context_count else 0


@pytest.fixture(scope="module")
def scored(spark):
    docs_df = with_clashing_columns(documents(spark, phrase_corpus()))
    return score_documents(docs_df, F.pmod("doc_id", F.lit(5)) == 2)


@pytest.fixture(scope="module")
def training():
    return [row[1] for row in phrase_corpus() if not is_held_out(row[0])]


def test_scores_match_reference_model(scored, training):
    ngram_counts, context_counts = count(training)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def interpolate_probability(ngrams):
        prob = 1 / (vocab_size + 1)
        for weights, ngram in zip(scored.weights, ngrams):
            context_count = context_counts[ngram[:-1]]
            prob += weights[bucket(context_count)] * (
                ngram_counts[ngram] / max(context_count, 1) - prob
            )
        return prob

    expected = []
    for doc_id, text, *_ in phrase_corpus():
        unigram_counts = [ngram_counts[ngrams[0]] for ngrams in token_ngrams(text)]
        base_score = sum(
            log10((n + 1) / (total_tokens + vocab_size + 1)) for n in unigram_counts
        )
        score = sum(
            log10(interpolate_probability(ngrams)) for ngrams in token_ngrams(text)
        )
        num_in_vocab = sum(n > 0 for n in unigram_counts)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(unigram_counts),
                num_in_vocab,
                total_tokens,
                base_score,
                score,
            )
        )
    assert_same_rows(scored.scores.drop("perplexity").collect(), expected)


def test_weights_are_fixed_point_of_exact_expectation_maximisation(scored, training):
    ngram_counts, context_counts = count(training)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)
    selected_mass, total_mass = np.zeros((2, *scored.weights.shape))
    for text in training:
        doc_ngram_counts, doc_context_counts = count([text])
        for ngrams in token_ngrams(text):
            prob, posteriors = uniform_prob, []
            for n, ngram in enumerate(ngrams):
                context_count = (
                    context_counts[ngram[:-1]] - doc_context_counts[ngram[:-1]]
                )
                weight = scored.weights[n, bucket(context_count)]
                weighted_prob = (
                    weight
                    * (ngram_counts[ngram] - doc_ngram_counts[ngram])
                    / max(context_count, 1)
                )
                prob = weighted_prob + (1 - weight) * prob
                posteriors.append(((n, bucket(context_count)), weighted_prob / prob))
            remaining_mass = 1.0
            for weight_index, posterior in reversed(posteriors):
                total_mass[weight_index] += remaining_mass
                selected_mass[weight_index] += remaining_mass * posterior
                remaining_mass *= 1 - posterior
    has_support = total_mass > 200
    assert has_support.sum() > 6
    assert selected_mass[has_support] / total_mass[has_support] == pytest.approx(
        scored.weights[has_support], abs=0.02
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(scored):
    score, base_score = (
        scored.scores.filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert base_score < 2 * score < 0


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True), order=2
    ).scores
    assert collect_sorted(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(False), order=1).scores.isEmpty()
