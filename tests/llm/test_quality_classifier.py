import tracemalloc
from collections import Counter, defaultdict
from math import exp, log
from random import Random

import pytest
from pyspark.sql import functions as F

from dropmart.llm import kneser_ney, quality_classifier
from dropmart.llm.kneser_ney import discounts, log_probabilities, train
from dropmart.llm.parcels import unpack_records
from dropmart.llm.quality_classifier import PerplexityFilterConfig, classify_documents
from dropmart.session import session_settings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
    words,
)
from tests.rows import create_df, collect_sorted


def trigrams(text):
    tokens = ["<s>", "<s>", *split(text, lower=True), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_length in (2, 1, 0):
            self.discounts[context_length] = [0, *discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: sum(word_counts.values())
            for context, word_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context)][min(count, 3)]
                for count in word_counts.values()
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context].get(ngram[-1], 0)
        discounted = count - self.discounts[len(context)][min(count, 3)]
        return (discounted + self.freed[context] * lower_order_prob) / self.totals[
            context
        ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx([0.6, 1.1, 1.8])
    assert discounts({1: 9}) == discounts({1: 9, 2: 1, 3: 50, 4: 1}) == [0.5, 1.0, 1.5]


def test_log_probabilities_match_reference_model(spark):
    random = Random(5)
    phrases = [" ".join(words(random, 3)) for _ in range(400)]
    train_rows = [(" ".join(random.choices(phrases, k=25)), n % 2) for n in range(80)]
    unseen_texts = [
        " ".join(random.choices(phrases, k=9)).upper(),
        *(row[1] for row in edge_case_rows()),
    ]
    eval_rows = train_rows[:4] + [
        (text, fold) for text in unseen_texts for fold in (0, 1)
    ]
    ref_models = [
        ReferenceKneserNey(text for text, fold in train_rows if fold == model_fold)
        for model_fold in (0, 1)
    ]

    context = trigrams(train_rows[0][0])[5][:2]
    vocabulary = [*ref_models[0].followers[()], "<unknown>"]
    assert sum(
        ref_models[0].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train(create_df(spark, "text string, fold int", train_rows))
    indexed_rows = [(index, *row) for index, row in enumerate(eval_rows)]
    scores_df = log_probabilities(
        create_df(spark, "number int, text string, fold int", indexed_rows), model
    )
    expected = [
        sum(log(ref_models[f].probability(ngram)) for ngram in trigrams(t))
        for t, f in eval_rows
    ]
    assert [row[-1] for row in collect_sorted(scores_df)] == pytest.approx(
        expected, rel=1e-6
    )


def test_model_is_trained_on_all_trusted_texts(spark):
    random = Random(11)
    texts = [" ".join(words(random, 6)) for _ in range(6_000)]
    trusted_df = spark.range(5_500).toDF("doc_id")
    predictions_df = classify_documents(documents(spark, enumerate(texts)), trusted_df)
    _, hashes, perplexities = zip(
        *collect_sorted(predictions_df, "doc_id", "text_hash", "perplexity")
    )

    text_folds = [(text, text_hash % 2) for text, text_hash in zip(texts, hashes)]
    ref_models = [
        ReferenceKneserNey({t for t, fold in text_folds[:5_500] if fold != held_out})
        for held_out in (0, 1)
    ]
    log_probs = [
        [log(ref_models[fold].probability(ngram)) for ngram in trigrams(t)]
        for t, fold in text_folds
    ]
    assert perplexities == pytest.approx(
        [exp(-sum(values) / len(values)) for values in log_probs], rel=1e-6
    )


def test_scores_are_independent_of_pass_count(spark, monkeypatch):
    random = Random(12)
    rows = [(n, generate_text(random, 400), n % 2) for n in range(200)]
    eval_data = (
        rows[140:]
        + rows[140:145]
        + [(200, None, 0), (201, "", 1), (202, "untrained", 2)]
    )
    schema = "number int, text string, fold int"
    train_df = create_df(spark, schema, rows[:150])
    eval_data = create_df(spark, schema, eval_data)
    single_pass_model = train(train_df)
    monkeypatch.setattr(kneser_ney, "_BYTES_PER_PASS", 1_000)
    multi_pass_model = train(train_df)
    assert (single_pass_model.sharding.passes, multi_pass_model.sharding.passes) == (
        1,
        3,
    )
    expected = collect_sorted(log_probabilities(eval_data, single_pass_model))
    assert collect_sorted(log_probabilities(eval_data, multi_pass_model)) == expected
    assert expected[-1] == (202, 2, 2, 0.0)


@pytest.mark.parametrize("n_trusted", [1, 40])
def test_small_corpus_trains_folds_together_with_identical_scores(
    spark, monkeypatch, n_trusted
):
    def train_spy(texts_df, *args):
        train_sizes.append(texts_df.count())
        return train(texts_df, *args)

    random, train_sizes = Random(16), []
    docs_df = documents(
        spark, [(n, generate_text(random, 100)) for n in range(60)] + edge_case_rows()
    )
    trusted_df = spark.range(n_trusted).toDF("doc_id")
    monkeypatch.setattr(quality_classifier, "train", train_spy)
    expected = collect_sorted(classify_documents(docs_df, trusted_df))
    assert train_sizes == [n_trusted]

    monkeypatch.setattr(quality_classifier, "is_small", lambda _: False)
    assert collect_sorted(classify_documents(docs_df, trusted_df)) == expected
    assert len(train_sizes) == 3 and sum(train_sizes[1:]) == n_trusted


def test_discount_query_count_is_independent_of_ngram_order(spark, monkeypatch):
    def collect_spy(df):
        query_counts[order] += 1
        return original_collect(df)

    texts_df = create_df(spark, "text string, fold int", [("a b c", 0), ("b c d", 0)])
    original_collect = type(texts_df).collect
    query_counts = Counter()
    monkeypatch.setattr(type(texts_df), "collect", collect_spy)
    for order in (1, 2):
        train(texts_df, order)
    assert query_counts[2] == query_counts[1] > 0


def test_packed_model_row_count_is_independent_of_shuffle_partitions(spark):
    random = Random(13)
    texts_df = create_df(
        spark,
        "text string, fold int",
        [(generate_text(random, 400), 0) for _ in range(40)],
    )
    row_counts = []
    for partitions in ("3", "40"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            row_counts.append(train(texts_df, order=2).terms.count())
    assert row_counts[0] == row_counts[1]


def test_scoring_does_not_emit_a_row_per_text_shard_pair(spark, monkeypatch):
    random = Random(14)
    rows = [(n, " ".join(words(random, 200)), 0) for n in range(1_000)]
    texts_df = create_df(spark, "number int, text string, fold int", rows).coalesce(2)
    monkeypatch.setattr(kneser_ney, "_sharding", lambda _: kneser_ney.Sharding(12, 1))
    model = train(texts_df, order=2)
    original_map_shards = kneser_ney.map_shards
    row_counts = []

    def map_shards_spy(*args):
        result_df = original_map_shards(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(kneser_ney, "map_shards", map_shards_spy)
    assert log_probabilities(texts_df, model).count() == len(rows)
    assert 0 < min(row_counts) and max(row_counts) <= len(rows)


def test_scoring_does_not_unpack_summary_on_driver(spark):
    texts_df = create_df(spark, "text string, fold int", [("a b c", 0), ("b c d", 0)])
    model = train(texts_df, order=1)
    expected = collect_sorted(log_probabilities(texts_df, model))
    tracemalloc.start()
    try:
        scores_df = log_probabilities(texts_df, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert collect_sorted(scores_df) == expected
    assert peak_bytes < 4 << 20


def test_trained_model_stores_probabilities_only_for_unigrams(spark):
    random = Random(15)
    texts = [generate_text(random, 400) for _ in range(40)]
    model = train(
        create_df(spark, "text string, fold int", [(text, 0) for text in texts])
    )
    stored_count = sum(
        (records[3] != 0).sum()
        for records in unpack_records(model.terms.toArrow().to_batches())
    )
    assert stored_count == len(
        {ngram[-1] for text in texts for ngram in trigrams(text)}
    )


def test_rejects_noisy_documents_and_keeps_clean_ones_in_every_language(spark):
    random = Random(6)
    rows = [(n, generate_text(random, 300), "en") for n in range(120)]
    rows += [(n, generate_text(random, 300)[::-1], "rare") for n in range(120, 150)]
    noisy_rows = [
        (n, generate_text(random, 300).replace(" ", "$$$ "), "en")
        for n in range(200, 210)
    ]
    duplicate_rows = [(n, rows[0][1], "en") for n in range(300, 600)]
    docs_df = documents(
        spark,
        [(*row, "a") for row in rows + noisy_rows + duplicate_rows] + edge_case_rows(),
    )
    trusted_df = create_df(
        spark, "doc_id bigint", [(n,) for n in (None, 1, *range(80), 120, 121, 901)]
    )

    predictions_df = classify_documents(with_clashing_columns(docs_df), trusted_df)
    assert predictions_df.count() == docs_df.count()
    rejected_ids = [
        doc_id
        for (doc_id,) in collect_sorted(predictions_df.filter("NOT kept"), "doc_id")
    ]
    assert rejected_ids == [None, *range(200, 210), 900, 901, 902]
    thresholds = dict(collect_sorted(predictions_df, "lang", "threshold"))
    assert thresholds["rare"] > thresholds["en"] and thresholds[None] is None

    clean_groups = predictions_df.filter("doc_id BETWEEN 0 AND 119").groupBy(
        F.col("doc_id") < 80
    )
    (_, unseen_perplexity), (_, trusted_perplexity) = collect_sorted(
        clean_groups.agg(F.avg("perplexity"))
    )
    assert trusted_perplexity == pytest.approx(unseen_perplexity, rel=0.15)


def test_keeps_all_nonempty_texts_when_trusted_set_is_empty(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c$$$"), (3, "")])
    predictions_df = classify_documents(
        docs_df, docs_df.limit(0), PerplexityFilterConfig(order=1)
    )
    assert collect_sorted(predictions_df, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_near_duplicates_do_not_lower_trusted_threshold(spark):
    rows = [(n, "en", n, 100.0 + n) for n in range(100)]
    rows += [(n, "en", n, 150 + n / 1e6) for n in range(100, 1_000)]
    scores_df = create_df(
        spark, "doc_id bigint, lang string, text_hash bigint, perplexity double", rows
    )
    trusted_df = spark.range(100).toDF("doc_id")
    thresholds_df = quality_classifier._compute_language_thresholds(
        scores_df, trusted_df, PerplexityFilterConfig()
    )
    assert collect_sorted(thresholds_df) == [
        ("en", pytest.approx(198 * (174 / 124) ** 2))
    ]


@pytest.mark.parametrize("n_trusted", [80, 15])
def test_rejects_noisy_source_comprising_one_third_of_rows(spark, n_trusted):
    random = Random(7)
    clean_rows = [(n, generate_text(random, 300), "en", "a") for n in range(120)]
    # The corrupted texts are synthetic.
    noisy_rows = [
        (n, generate_text(random, 300).replace(" ", "$$$ "), "en", "junk")
        for n in range(120, 180)
    ]
    trusted_df = spark.range(n_trusted).toDF("doc_id")
    predictions_df = classify_documents(
        documents(spark, clean_rows + noisy_rows), trusted_df
    )
    assert collect_sorted(predictions_df, "doc_id", "kept") == [
        (n, n < 120) for n in range(180)
    ]


def test_noisy_documents_do_not_affect_trusted_threshold(spark):
    rows = [(n, "en", n, 100.0 + n if n < 100 else 1e3 * n) for n in range(1_000)]
    scores_df = create_df(
        spark, "doc_id bigint, lang string, text_hash bigint, perplexity double", rows
    )
    trusted_df = spark.range(100).toDF("doc_id")
    clean_thresholds, noisy_thresholds = (
        collect_sorted(
            quality_classifier._compute_language_thresholds(
                df, trusted_df, PerplexityFilterConfig()
            )
        )
        for df in (scores_df.filter("doc_id < 100"), scores_df)
    )
    assert noisy_thresholds == clean_thresholds


def test_querying_predictions_does_not_recompute_thresholds(spark, capsys):
    docs_df = documents(spark, [(n, f"a b {n}") for n in range(8)])
    classify_documents(
        docs_df, docs_df, PerplexityFilterConfig(order=1, min_trusted=1)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 3 and "Aggregate" not in plan


def test_outlier_threshold_applies_only_to_languages_with_too_few_trusted_texts(spark):
    n_trusted = {"en": 20, "de": 19, None: 0}
    rows = [
        (100 * lang_index + n, lang, n, 100.0 + n, n < count)
        for lang_index, (lang, count) in enumerate(n_trusted.items())
        for n in range(100)
    ]
    schema = (
        "doc_id bigint, lang string, text_hash bigint, perplexity double, good boolean"
    )
    scores_df = create_df(spark, schema, 2 * rows + [(300, "de", 100, None, True)])
    trusted_df = scores_df.filter("good")
    thresholds_df = quality_classifier._compute_language_thresholds(
        scores_df.drop("good"), trusted_df, PerplexityFilterConfig()
    )
    trusted_limit = 119 * (114 / 104) ** 2
    outlier_limit = 174 * (174 / 124) ** 3
    assert dict(collect_sorted(thresholds_df)) == pytest.approx(
        {"en": trusted_limit, "de": outlier_limit, None: outlier_limit}
    )
