"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the longest path."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize_joined, temporary_tables
from gaugeflow.relational.skew import (
    HotKeys,
    broadcast_if_small,
    fits_broadcast,
    get_max_rows_per_task,
)

_MAX_STEPS_WITHOUT_SHUFFLE = 6


def connected_components(edges_df: DataFrame, jvm_only: bool = False) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by the component's smallest node.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of edges never grows, and
    the result is materialized. Each task first contracts its own edges to stars, so fewer iterations are
    needed when a component's edges are colocated. `jvm_only` skips this local contraction, which is the
    only step that needs Python workers.
    """
    endpoints_df = edges_df.toDF("high", "low")
    if jvm_only:
        edges_df = endpoints_df.filter("high != low").selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        )
    else:
        edges_df = endpoints_df.mapInArrow(
            _contract_batches_to_stars, endpoints_df.schema
        )
    with temporary_tables(edges_df.sparkSession) as materialize_temp:
        while True:
            edges_df = materialize_temp(edges_df)
            converged, max_degree, n_nodes = _compute_graph_stats(edges_df)
            if converged:
                leaves_df = edges_df.selectExpr("high AS node", "low AS component")
                return materialize_joined(
                    leaves_df.union(edges_df.select("low", "low").distinct())
                )
            edges_df = _run_star_contraction(
                edges_df,
                n_nodes,
                max_degree > get_max_rows_per_task(edges_df.sparkSession),
            )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch and emit an edge from every non-root node to its local component's smallest node."""
    for batch in batches:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], batch.schema
        )


def _compute_graph_stats(edges_df: DataFrame) -> tuple[bool, int, int]:
    """Return whether all components are stars, the maximum degree and the node count.

    All components are stars when every node with a smaller neighbour has degree 1.
    """
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    stats_df = degrees_df.selectExpr(
        "count_if(is_high = 1 AND degree > 1) = 0",
        "coalesce(max(degree), 0)",
        "count(*)",
    )
    return tuple(stats_df.first())


def _run_star_contraction(
    edges_df: DataFrame, n_nodes: int, has_hot_keys: bool
) -> DataFrame:
    def join_min_neighbour(
        df: DataFrame, join_key: str, neighbours_df: DataFrame
    ) -> DataFrame:
        min_neighbour_df = (
            neighbours_df.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
        )
        hot_keys = (
            HotKeys.of(df, [join_key])
            if has_hot_keys and not can_broadcast
            else HotKeys([join_key])
        )
        return hot_keys.join(df, broadcast_if_small(min_neighbour_df, n_nodes), "left")

    # If the neighbour lookup can be broadcast, extra pointer-following steps need no shuffle and save full iterations.
    relinked_df = edges_df
    can_broadcast = fits_broadcast(edges_df, n_nodes)
    for _ in range(_MAX_STEPS_WITHOUT_SHUFFLE if can_broadcast else 1):
        relinked_df = join_min_neighbour(relinked_df, "low", edges_df).selectExpr(
            "high", "nvl(smallest, low) AS low"
        )
    joined_df = join_min_neighbour(relinked_df, "high", relinked_df)
    return (
        joined_df.selectExpr("if(low = smallest, high, low)", "smallest")
        .toDF("high", "low")
        .distinct()
    )


def compute_forest_stats(nodes_df: DataFrame) -> DataFrame:
    """Compute each node's `root`, `depth` and `n_descendants` from acyclic (node, parent) rows.

    Uses pointer doubling: in iteration k, each node propagates its count to the ancestor 2**k levels
    up, then replaces its own pointer with that ancestor's pointer.
    """
    state_df = materialize_joined(
        nodes_df.selectExpr(
            "node",
            "parent AS ancestor",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "0L AS n_descendants",
        )
    )
    while True:
        active_df = state_df.filter("ancestor IS NOT NULL")
        max_in_degree = (
            active_df.groupBy("ancestor").count().agg(F.max("count")).first()[0]
        )
        if max_in_degree is None:
            return state_df.drop("ancestor")
        has_hot_keys = max_in_degree > get_max_rows_per_task(nodes_df.sparkSession)
        hot_keys = (
            HotKeys.of(active_df, ["ancestor"])
            if has_hot_keys
            else HotKeys(["ancestor"])
        )
        ancestors_df = state_df.selectExpr(
            "node AS ancestor", "struct(ancestor, root, depth) AS above"
        )
        advanced_df = hot_keys.join(active_df, ancestors_df).selectExpr(
            "node",
            "above.ancestor",
            "above.root",
            "depth + above.depth AS depth",
            "n_descendants",
        )
        increments_df = (
            active_df.groupBy("ancestor")
            .agg(F.sum(F.col("n_descendants") + 1))
            .toDF("node", "received")
        )
        merged_df = advanced_df.unionByName(state_df.filter("ancestor IS NULL")).join(
            increments_df, "node", "left"
        )
        updated_df = merged_df.withColumn(
            "n_descendants", F.expr("n_descendants + coalesce(received, 0)")
        )
        state_df = materialize_joined(updated_df.drop("received"))
