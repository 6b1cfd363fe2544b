from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from dropmart.llm.mixing import (
    MixConfig,
    cycled_weights,
    fixed_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
)
from tests.rows import collect_sorted


def make_source_documents(doc_counts):
    """Generate the given number of ten-word documents for each source."""
    random = Random(5)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, generate_text(random, 10), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    docs_df = documents(
        spark, make_source_documents({"B": 1, "a": 20, "z": 60, "é": 0, None: 19})
    )
    docs_df = docs_df.union(documents(spark, [(500, None, "en", "é")]))
    plan_df = plan_mix(docs_df, MixConfig(cycled_weights([5, 2, 1]), scale=1.5))
    source_totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert collect_sorted(source_totals_df) == [
        (None, 190, 380, 380),
        ("B", 10, 20, 20),
        ("a", 200, 400, 400),
        ("z", 600, 700, 700),
        ("é", 0, 0, 0),
    ]
    assert Counter(collect_sorted(plan_df.filter("source = 'z'"), "taken")) == {
        (20,): 10,
        (10,): 50,
    }


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, make_source_documents({"a": 300}))
    baseline, repartitioned, reseeded = (
        collect_sorted(
            plan_mix(df, MixConfig(fixed_weights({"a": 1}), 0.501, seed=seed)),
            "doc_id",
            "taken",
        )
        for df, seed in (
            (docs_df, 0),
            (docs_df.orderBy("text").repartition(5), 0),
            (docs_df, 1),
        )
    )
    assert baseline == repartitioned != reseeded
    assert Counter(sampled_words for _, sampled_words in baseline) == {
        10: 150,
        3: 1,
        0: 149,
    }
    assert 55 < sum(sampled_words > 0 for _, sampled_words in baseline[:150]) < 95


def test_mixed_documents_match_target_word_counts(spark):
    rows = (
        make_source_documents({"a": 40, "b": 9, None: 5, "unwanted": 3})
        + edge_case_rows()
    )
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "epoch", F.lit("old")
    )
    config = MixConfig(
        fixed_weights({"a": 1, "b": 1, "c": 3, None: 0.1}), scale=0.25, max_epochs=3
    )
    plan_df = plan_mix(docs_df, config)
    mixed_df = mix_documents(docs_df, config)
    assert plan_df.count() == len(rows) and mixed_df.columns == docs_df.columns

    targets = dict(collect_sorted(plan_df, "source", "target"))
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(split(row.text))
        assert any(
            row.doc_id == n and (text or "").startswith(row.text)
            for n, text, *_ in rows
        )
        assert (
            row.n_chars == len(row.text)
            and row[5:-1] == CLASHING_COLUMNS
            and 0 <= row.epoch < 3
        )
    assert sum(targets.values()) == pytest.approx(
        sum(len(split(row[1])) for row in rows) / 4
    )
    assert word_counts == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert (targets["b"], targets["unwanted"]) == (3 * 170, 0)
