from itertools import combinations
from random import Random

import pytest

from dropmart.llm import jaccard_join
from dropmart.llm.jaccard_join import (
    SimilarityConfig,
    similarity_components,
    similarity_join,
)
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    split,
    with_clashing_columns,
    words,
)
from tests.rows import collect_sorted


def shingles(text, width):
    tokens = split(text, lower=True)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_jaccard_join(rows, similarity):
    shingle_sets = [shingles(row[1], similarity.shingle_words) for row in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    member_ids = [
        {rows[index][0] for index in component} - {None} for component in components
    ]
    return sort_nulls_first(
        (row[0], len(shingle_set), min(doc_ids, default=None), len(component))
        for row, shingle_set, doc_ids, component in zip(
            rows, shingle_sets, member_ids, components
        )
    )


def edited_copies(random):
    """Generate near-duplicate clusters by editing earlier texts, so similar pairs form chains."""
    boilerplate, texts = words(random, 15), []
    for _ in range(12):
        cluster = [boilerplate + words(random, random.randint(5, 120))]
        for _ in range(random.randint(0, 40)):
            tokens = list(random.choice(cluster))
            for _ in range(random.randint(0, 3)):
                pos = random.randrange(len(tokens))
                tokens[pos : pos + random.randint(0, 2)] = words(
                    random, random.randint(0, 2)
                )
            cluster.append(tokens)
        texts += [" ".join(tokens) for tokens in cluster]
    texts += ["a", "A", "a b", "a\nB", "a b c", "é", "É", texts[0].title()]
    random.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


def dense_sets(random):
    """Generate token sets from a small vocabulary, so many pairs lie right at the threshold."""
    return [
        (n, " ".join(random.sample("abcdefghijklmnopqr", 4 + n % 6)))
        for n in range(250)
    ]


@pytest.mark.parametrize(
    ("corpus", "similarity"),
    [(edited_copies, SimilarityConfig(4, 85)), (dense_sets, SimilarityConfig(1, 70))],
)
def test_components_match_brute_force(spark, monkeypatch, corpus, similarity):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_SALT", 8)
    rows = corpus(Random(9))
    components_df = similarity_components(
        with_clashing_columns(documents(spark, rows)), similarity
    )
    columns = "doc_id", "n_shingles", "component_id", "component_size"
    assert collect_sorted(components_df, *columns) == brute_force_jaccard_join(
        rows, similarity
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = [*dense_sets(Random(4)), (300, "a b"), (301, "B A"), (302, None), (303, "")]
    shingle_sets = {doc_id: frozenset(shingles(text, 1)) for doc_id, text in rows}
    set_ids = {
        grams: doc_id for doc_id, grams in reversed(shingle_sets.items()) if grams
    }
    members_df, pairs_df = similarity_join(
        documents(spark, rows), SimilarityConfig(1, 70)
    )
    assert collect_sorted(members_df) == [
        (doc_id, set_ids.get(grams, doc_id)) for doc_id, grams in shingle_sets.items()
    ]
    assert collect_sorted(pairs_df) == sorted(
        (*sorted((set_ids[a], set_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(set_ids, 2)
        if 100 * len(a & b) >= 70 * len(a | b)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base = words(Random(1), 400)
    rows = [(n, " ".join([*base[:n], f"edit{n}", *base[n + 1 :]])) for n in range(400)]
    original_verify = jaccard_join._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.toDF("one", "other").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    components_df = similarity_components(documents(spark, rows))
    assert set(collect_sorted(components_df, "component_id", "component_size")) == {
        (0, 400)
    }
    assert sum(candidate_counts) < 10 * len(rows)


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(percent=0)
