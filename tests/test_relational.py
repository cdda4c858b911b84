import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.relational import graphs, ordering
from gaugeflow.relational.rows import (
    keep_latest_by_key,
    set_fingerprint,
    create_literal_df,
)
from gaugeflow.relational.skew import HotKeys, lookup_join, tiled_pair_join
from gaugeflow.schemas import DOUBLE, INT, TEXT, record
from tests.builders import collect_sorted

# Key 0 is the hot key: it has half of the rows, most of which share the same value.
ROWS = [
    (0 if n % 2 else n % 31, n, float(n % 7 if n % 3 == 0 else 5)) for n in range(200)
]


@pytest.fixture
def skewed(strained):
    return create_literal_df(strained, ROWS, record(key=INT, id=INT, value=DOUBLE))


def test_deduplication_keeps_latest_row_even_with_null_value(spark):
    df = create_literal_df(
        spark,
        [("a", 1, 5.0), ("a", 2, None), ("a", 2, None)],
        record(k=TEXT, n=INT, v=DOUBLE),
    )
    assert collect_sorted(keep_latest_by_key(df, ["k"], "n")) == [("a", 2, None)]


def test_set_fingerprint_distinguishes_sets_and_ignores_order(spark):
    members = [
        (name, item)
        for name, items in {"x": "abc", "y": "cba", "z": "abd"}.items()
        for item in items
    ]
    df = create_literal_df(spark, members, record(name=TEXT, item=TEXT))
    fingerprints = dict(df.groupBy("name").agg(set_fingerprint("item")).collect())
    assert fingerprints["x"] == fingerprints["y"] != fingerprints["z"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup = create_literal_df(
        strained,
        [(key, f"label {key}") for key in range(0, 40, 3)],
        record(key=INT, label=TEXT),
    )
    assert collect_sorted(lookup_join(skewed, lookup, ["key"], how)) == collect_sorted(
        skewed.join(lookup, "key", how)
    )


def test_hot_key_rows_are_marked(skewed):
    marked = HotKeys.of(skewed, ["key"]).mark(skewed, "is_hot")
    assert collect_sorted(marked, "id", "is_hot") == [
        (row_id, key == 0) for key, row_id, _ in ROWS
    ]
    assert HotKeys(["key"]).mark(skewed, "is_hot").filter("is_hot").isEmpty()


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_splits_hot_key(skewed, hot_key):
    skewed = skewed.replace(0, hot_key, ["key"])
    hot_keys = HotKeys.of(skewed, ["key"])
    assert (
        max(
            Counter(
                collect_sorted(hot_keys.scatter(skewed), *hot_keys.salted_keys)
            ).values()
        )
        < 20
    )


def test_tiled_pair_join_emits_each_pair_once_and_balances_partitions(skewed):
    pairs = tiled_pair_join(
        skewed.selectExpr("key", "id AS a"),
        skewed.selectExpr("key", "id AS b"),
        ["key"],
    )
    actual = pairs.select("a", "b", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (a, b) for key_a, a, _ in ROWS for key_b, b, _ in ROWS if key_a == key_b
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


def test_global_positions_are_contiguous_across_slices(skewed):
    sliced = ordering.assign_range_slices(skewed, ["key", "id"])
    numbered = ordering.with_global_position(sliced, ["key", "id"], "n", start=10)
    assert len(set(collect_sorted(sliced, ordering.SLICE_COL))) > 1
    assert collect_sorted(numbered, "n", "id") == [
        (n, row[1]) for n, row in enumerate(sorted(ROWS), 10)
    ]


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_rows_are_found_across_slices(skewed, step):
    with_duplicates = skewed.union(skewed.filter("id % 5 = 0"))
    paired = ordering.with_adjacent_row(
        with_duplicates, ["key"], ["id"], HotKeys.of(skewed, ["key"]), ["id"], step
    )
    expected = []
    for key, row_id, _ in ROWS:
        group = dict(
            enumerate(other_id for other_key, other_id, _ in ROWS if other_key == key)
        )
        position = list(group.values()).index(row_id)
        expected.append((row_id, position, len(group), group.get(position + step)))
    assert (
        collect_sorted(paired, "id", "position", "group_size", "adjacent.id")
        == expected
    )


def test_medians_are_exact_for_hot_and_regular_keys(skewed):
    medians = ordering.exact_median(
        skewed, ["key"], "value", "id", HotKeys.of(skewed, ["key"])
    )
    groups = defaultdict(list)
    for key, _, value in ROWS:
        groups[key].append(value)
    assert collect_sorted(medians) == sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )


def test_connected_components_handle_long_chains_and_hubs_across_partitions(strained):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in range(100, 130)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    edges_df = create_literal_df(strained, edges, record(a=INT, b=INT)).repartition(
        4, "a"
    )
    expected = (
        [(node, 0) for node in range(60)]
        + [(node, 100) for node in range(100, 131)]
        + [(200, 200), (201, 200)]
    )
    assert collect_sorted(graphs.connected_components(edges_df)) == expected


def test_forest_stats_match_naive_ancestor_traversal(strained):
    rng = random.Random(1)
    parents = {0: None, 1: None} | {
        n: rng.choice([0, n - 1, n - 1, n - 2]) for n in range(2, 50)
    }

    def get_ancestors(node: int) -> list[int]:
        return (
            []
            if parents[node] is None
            else [parents[node], *get_ancestors(parents[node])]
        )

    descendant_counts = Counter(
        ancestor for node in parents for ancestor in get_ancestors(node)
    )
    forest_stats = graphs.compute_forest_stats(
        create_literal_df(strained, parents.items(), record(node=INT, parent=INT))
    )
    assert collect_sorted(forest_stats, "node", "root", "depth", "n_descendants") == [
        (
            node,
            [node, *get_ancestors(node)][-1],
            len(get_ancestors(node)),
            descendant_counts[node],
        )
        for node in parents
    ]
