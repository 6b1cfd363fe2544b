"""Tests comparing the generic operators with brute-force results on skewed and degenerate inputs."""

from bisect import bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from dropmart.operators.components import connected_components
from dropmart.operators.keys import assign_surrogate_keys, assign_sequential_keys
from dropmart.operators.quantiles import exact_quantiles
from dropmart.operators.sampling import sample_per_group, sample_rows
from dropmart.operators.sequences import (
    asof_join,
    split_hot_keys,
    with_nearest_non_null,
    with_row_number,
)
from dropmart.operators.upsert import upsert
from dropmart.operators.validation import with_defaults
from tests.rows import create_df, collect_sorted, values


def skewed_key(rng: Random) -> str:
    return rng.choice(["hot", "hot", "warm", "warm", f"k{rng.randrange(500)}"])


def test_surrogate_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("string(id) AS name")
    keyed_rows = collect_sorted(assign_surrogate_keys(df, "key", "name", F.lit(70)))
    keys = {key for _, key in keyed_rows}
    assert len(keys) == 5_000
    assert 70 < min(keys) and max(keys) < 6_000
    assert (
        collect_sorted(
            assign_surrogate_keys(df.repartition(3), "key", "name", F.lit(70))
        )
        == keyed_rows
    )


def test_sequential_keys_are_consecutive_for_sparse_sort_values(spark):
    df = spark.range(30_000).selectExpr("xxhash64(id) AS position")
    keyed_df = assign_sequential_keys(df, "key", ["position"], after=5)
    assert [key for _, key in collect_sorted(keyed_df)] == list(range(6, 30_006))


def test_defaults_fill_only_missing_columns(spark):
    df = create_df(spark, "a int", [(None,)])
    assert collect_sorted(with_defaults(df, {"a": F.lit(1), "b": F.lit(2)})) == [
        (None, 2)
    ]


def test_upsert_updates_only_specified_columns(spark):
    schema = "id string, name string, since int"
    target_df = create_df(
        spark, schema, [("A", "a", 1), ("B", "b", 1), ("C", None, 1), ("D", "d", 1)]
    )
    source_df = create_df(
        spark, schema, [("á", None, 2), ("B", "B", 2), ("C", None, 2), ("E", "e", 2)]
    )
    assert collect_sorted(upsert(target_df, source_df, "id", ["name"])) == [
        ("A", None, 1, "updated"),
        ("B", "B", 1, "updated"),
        ("C", None, 1, "unchanged"),
        ("D", "d", 1, "unchanged"),
        ("E", "e", 2, "inserted"),
    ]


def test_exact_quantiles_match_nearest_rank_in_sorted_list(spark):
    rng = Random(3)
    groups = {
        None: [rng.randint(-50, 50) for _ in range(1_000)],
        "wide": [rng.randint(-(2**62), 2**62) for _ in range(999)],
        "dense": [2**60 + n for n in range(2_000)],
        "same": [7] * 300,
        "pair": [2, 1],
        "one": [0],
    }
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in [*group_values, None]
    ]
    percentiles = {f"p{percentile}": percentile for percentile in (0, 25, 50, 99, 100)}
    result_df = exact_quantiles(
        create_df(spark, "g string, v bigint", rows), ["g"], "v", percentiles
    )
    assert {row[0]: list(row[1:]) for row in result_df.collect()} == {
        group: [len(group_values)]
        + [
            sorted(group_values)[max(-(-len(group_values) * p // 100), 1) - 1]
            for p in percentiles.values()
        ]
        for group, group_values in groups.items()
    }


@pytest.mark.parametrize("size", [300, 40_000], ids=["plain", "hot keys"])
def test_asof_join_matches_per_key_binary_search(spark, size):
    rng = Random(size)
    events = [(skewed_key(rng), rng.choice([500, n % 999]), n) for n in range(size)]
    states = [(skewed_key(rng), rng.randrange(100, 999, 50), n) for n in range(60)]
    history = defaultdict(list)
    for key, time, state_id in sorted(states):
        history[key].append((time, state_id))

    def get_state_as_of(key, time):
        index = bisect_right(history[key], (time, size))
        return history[key][index - 1][1] if index else None

    joined_df = asof_join(
        create_df(spark, "key string, time int, event bigint", events),
        create_df(spark, "key string, time int, state bigint", states),
        "key",
        "time",
        "state",
    )
    assert collect_sorted(joined_df) == sorted(
        (key, t, n, get_state_as_of(key, t)) for key, t, n in events
    )


def test_row_number_and_nearest_non_null_span_hot_key_slices(spark):
    rng = Random(5)
    rows = [(skewed_key(rng), n, n if n % 9_001 == 17 else None) for n in range(40_000)]
    sliced_df = split_hot_keys(
        create_df(spark, "key string, n int, mark int", rows), "key", ["n"]
    )
    assert max(values(sliced_df.groupBy("key", "_slice").count(), "count")) < 8_000

    result_df = with_row_number(sliced_df, "key", ["n"], "position")
    result_df = with_nearest_non_null(result_df, "key", ["n"], "behind", F.col("mark"))
    result_df = with_nearest_non_null(
        result_df, "key", ["n"], "ahead", F.col("mark"), ahead=True
    )
    marks = [(key, n) for key, n, mark in rows if mark]
    row_counts, expected = Counter(), []
    for key, n, _ in rows:
        row_counts[key] += 1
        previous_mark = max((m for k, m in marks if k == key and m < n), default=None)
        next_mark = min((m for k, m in marks if k == key and m > n), default=None)
        expected.append((n, row_counts[key], previous_mark, next_mark))
    assert collect_sorted(result_df, "n", "position", "behind", "ahead") == expected


def test_connected_components_match_naive_union_find(spark):
    rng = Random(7)
    chain = rng.sample(range(1_000), 400)
    edges = list(zip(chain, chain[1:]))
    edges += [(2_999, leaf) for leaf in range(2_000, 2_500)]
    edges += [
        (rng.randrange(3_000, 3_600), rng.randrange(3_000, 3_600)) for _ in range(350)
    ]
    edges += [(9_000, 9_000), *edges[:50]]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(connected_components(create_df(spark, "a int, b int", edges)))
        == expected
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1_000)
    sample = collect_sorted(sample_rows(df, "id", 5, seed=1))
    assert len(set(sample)) == 5
    assert collect_sorted(sample_rows(df.repartition(7), "id", 5, seed=1)) == sample
    assert collect_sorted(sample_rows(df, "id", 5, seed=2)) != sample
    assert sample_rows(spark.range(3), "id", 5, seed=1).count() == 3


def test_sample_is_uniformly_distributed(spark):
    sample = values(sample_rows(spark.range(100_000), "id", 5_000, seed=0), "id")
    assert all(
        400 < count < 600 for count in Counter(n // 10_000 for n in sample).values()
    )


def test_sample_per_group_matches_sampling_each_group_separately(spark):
    sizes = {None: 101, "huge": 20_000, "exact": 100, "tiny": 2}
    groups = [group for group, size in sizes.items() for _ in range(size)]
    df = create_df(spark, "id bigint, g string", enumerate(groups))
    expected = [
        (row_id, group, size)
        for group, size in sizes.items()
        for row_id in values(
            sample_rows(df.filter(df.g.eqNullSafe(group)), "id", 100, 4), "id"
        )
    ]
    assert collect_sorted(sample_per_group(df, "g", "id", 100, 4)) == sorted(expected)
