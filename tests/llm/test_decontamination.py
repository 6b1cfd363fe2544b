from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from dropmart.llm.decontamination import MatchConfig, score_contamination, find_leaks
from dropmart.llm.simhash import (
    WindowShape,
    block_flip_masks,
    block_keys,
    choose_window_shape,
    window_fingerprints,
)
from dropmart.sources.folders import Scratch
from tests.comparing import executed_plan
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns, words
from tests.rows import create_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"


def simhash(hashes):
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return (sum(1 << bit for bit in majority_bits) + 2**63) % 2**64 - 2**63


def weighted_jaccard(passage, item, items):
    def count_shingles(tokens):
        return Counter(zip(tokens, tokens[1:], tokens[2:]))

    def sum_weights(counts):
        return sum(n / max(item_frequency[shingle], 1) for shingle, n in counts.items())

    item_frequency = Counter(
        shingle for tokens in items for shingle in count_shingles(tokens)
    )
    return sum_weights(count_shingles(passage) & count_shingles(item)) / sum_weights(
        count_shingles(passage) | count_shingles(item)
    )


def test_window_fingerprints_match_reference_simhash(spark):
    rng = Random(1)
    doc_hashes = [
        [rng.randrange(-(2**63), 2**63) for _ in range(size)]
        for size in (0, 11, 12, 150)
    ]
    doc_hashes.append([-1] * 100)
    shapes = [WindowShape(2, 6), WindowShape(4, 3), WindowShape(8, 6)]
    hashes_df = create_df(spark, "n int, hashes array<bigint>", enumerate(doc_hashes))
    fingerprints_df = window_fingerprints(hashes_df, shapes)
    assert collect_sorted(fingerprints_df.drop("hashes")) == [
        (
            doc_id,
            stride,
            blocks,
            start,
            simhash(hashes[start : start + stride * blocks]),
        )
        for doc_id, hashes in enumerate(doc_hashes)
        for stride, blocks in shapes
        for start in range(0, len(hashes) - stride * blocks + 1, stride)
    ]
    assert "Python" not in executed_plan(fingerprints_df)


def test_item_contains_full_window_at_any_offset(spark):
    lengths_df = spark.range(1, 300).select(F.col("id").cast("int"))
    for length, (stride, blocks) in lengths_df.select(
        "id", choose_window_shape(F.col("id"))
    ).collect():
        assert min(0.6 * length, 48) <= stride * blocks <= length - stride + 1


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_block_probes_find_fingerprints_within_hamming_radius(spark, radius):
    rng, pairs = Random(radius), []
    for pair_id in range(300):
        original = rng.getrandbits(64)
        perturbed = original ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        pairs += [
            (pair_id, 4, 3, fingerprint - 2**63)
            for fingerprint in (original, perturbed)
        ]
    fingerprints_df = create_df(
        spark, "n int, stride int, blocks int, fingerprint bigint", pairs
    )
    keys = [
        keys for _, keys in collect_sorted(fingerprints_df.select("n", block_keys()))
    ]
    for left_keys, right_keys in zip(keys[::2], keys[1::2]):
        assert {
            key ^ mask for key in left_keys for mask in block_flip_masks(radius)
        } & set(right_keys)


@pytest.mark.parametrize("radius", [None, 7])
def test_finds_items_of_any_length_at_any_offset(spark, radius):
    rng = Random(2)
    template = words(rng, 10)
    items = [words(rng, length) for length in (8, 14, 15, 30, 31, 59, 130)]
    items += [template + words(rng, 12) for _ in range(3)]
    doc_rows, expected = [], []
    for item_id, item in enumerate(items):
        for start in (*range(17), 8_190):
            text = [
                *words(rng, start),
                ",\n".join(item).upper(),
                *words(rng, start % 3),
            ]
            expected.append((len(doc_rows), item_id, start, 1.0))
            doc_rows.append((len(doc_rows), " ".join(text)))
    for item_id, position in ((5, 2), (5, 56), (6, 10)):
        edited = [*items[item_id][:position], "edited", *items[item_id][position + 1 :]]
        similarity = weighted_jaccard(edited, items[item_id], items)
        expected.append((len(doc_rows), item_id, 0, pytest.approx(similarity)))
        doc_rows.append((len(doc_rows), " ".join(edited)))
    doc_rows += [
        (700, " ".join(template + words(rng, 50))),
        (701, "none of these"),
        *edge_case_rows(),
    ]

    item_rows = [(index, " ".join(item)) for index, item in enumerate(items)]
    item_rows += [
        item_rows[0],
        (20, None),
        (21, ""),
        (None, "?!"),
        (22, "None of these"),
    ]
    docs_df = with_clashing_columns(documents(spark, doc_rows))
    benchmark_df = with_clashing_columns(create_df(spark, ITEMS_SCHEMA, item_rows))
    leaks_df = find_leaks(
        docs_df, benchmark_df, MatchConfig(radius, index_entries=3_000)
    )
    assert collect_sorted(leaks_df.drop("text_hash")) == expected


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(min_similarity=0.3, index_entries=150)]
)
def test_leaks_of_edited_items_match_brute_force_search(spark, matching):
    rng, texts = Random(4), []
    template = words(rng, 10)
    items = [words(rng, length) for length in (8, 14, 15, 18, 22, 26, 30, 45)]
    items += [template + words(rng, length) for length in (0, 3, 12)] + [
        words(rng, 4) * 5
    ]
    for item in items * 12:
        edited = list(item)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(2, len(edited) - 2)
            edited[position : position + 1] = rng.choice(
                [["edited"], [], ["added", edited[position]]]
            )
        texts.append(
            [*words(rng, rng.randrange(9)), *edited, *words(rng, len(texts) % 5)]
        )

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if weighted_jaccard(text, item, []):
            padded = text + [None] * len(item)
            passages = (padded[start : start + len(item)] for start in range(len(text)))
            scores = [
                round(weighted_jaccard(passage, item, items), 9) for passage in passages
            ]
            if (best_score := max(scores)) >= matching.min_similarity:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        scores.index(best_score),
                        pytest.approx(best_score),
                    )
                )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))),
        matching,
    )
    assert len(expected) > 60
    assert collect_sorted(leaks_df.drop("text_hash")) == expected


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = score_contamination(
        documents(spark, edge_case_rows()), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted(report_df.drop("doc_id")) == [(False, 0, 0.0)] * len(
        edge_case_rows()
    )


def test_passage_comparison_does_not_recompute_item_shingles(
    spark, monkeypatch, capsys
):
    def explain_result(self, df):
        df.explain()
        return original_result(self, df)

    original_result = Scratch.result
    item = " ".join(words(Random(21), 20))
    monkeypatch.setattr(Scratch, "result", explain_result)
    leaks_df = find_leaks(
        documents(spark, [(1, item)]),
        create_df(spark, ITEMS_SCHEMA, [(7, item), (8, item)]),
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id", "similarity") == [
        (1, 7, 1.0),
        (1, 8, 1.0),
    ]
    assert capsys.readouterr().out.count("Generate explode") == 1
