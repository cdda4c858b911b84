import random
from itertools import combinations

from gaugeflow.llm.linking import find_linked_components
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import LONG, record
from tests.llm.corpus import reference_component_labels


def test_large_cliques_merge_with_few_comparisons_and_no_missed_edges(spark):
    # A single bucket whose first pivot has no edges: two 1,000-node cliques joined by one edge, plus sparse edges.
    sparse_edges = random.Random(0).sample(list(combinations(range(2000, 2060), 2)), 25)
    edges_df = create_literal_df(
        spark, [(17, 1983), *sparse_edges], record(low=LONG, high=LONG)
    )
    entries_df = spark.range(2061).selectExpr(
        "0L AS bucket", "id AS node", "id AS rank", "1 AS size", "1 AS reach"
    )
    candidate_counts = []

    def verify_candidates(candidates_df):
        candidate_counts.append(candidates_df.count())
        pairs_df = candidates_df.selectExpr(
            "*", "least(pivot, node) AS low", "greatest(pivot, node) AS high"
        )
        same_clique_df = pairs_df.filter("high < 2000 AND low div 1000 = high div 1000")
        return same_clique_df.unionByName(pairs_df.join(edges_df, ["low", "high"]))

    component_by_node = dict(
        find_linked_components(entries_df, verify_candidates).collect()
    )
    assert [component_by_node.get(node, node) for node in range(2061)] == [
        0
    ] * 2000 + reference_component_labels(2061, sparse_edges)[2000:]
    n_pairs_outside_cliques = 2061 * 2060 // 2 - 1000 * 999
    assert sum(candidate_counts) < n_pairs_outside_cliques + 200_000
