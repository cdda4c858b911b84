"""Find connected components of similar items that share a bucket, without an all-pairs comparison per bucket.

The first pass compares every member of a bucket with one pivot, which is enough to connect a cluster of
near-duplicates. Later passes sample increasingly many pivots and compare them only with members of other
components. A bucket is finished once each of its pairs has been compared or is in the same component, so the
result is identical to an all-pairs comparison. Only DataFrame operations are used.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import write_with_metrics
from gaugeflow.llm.steps import passing_steps
from gaugeflow.relational.graphs import connected_components
from gaugeflow.relational.rows import create_empty_df
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import LONG, record

DataFrameTransform = Callable[[DataFrame], DataFrame]

_PIVOT_GROWTH_FACTOR = 64
_MEMBERS_PER_TILE = 256


def find_linked_components(
    entries: DataFrame,
    verify_candidates: DataFrameTransform,
    prefilter: Column | None = None,
) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the smallest node in it.

    `entries` has one row per bucket and node: (bucket, node, rank, size, reach) plus any extra columns. Two nodes
    are candidates if they share a bucket in which neither's size exceeds the other's reach, and `prefilter` holds.
    `prefilter` sees one node's columns directly and the other's in the `visitor` struct. `verify_candidates`
    receives materialized (pivot, node) candidates and returns those that are links. The highest-ranked node in a
    bucket is its first pivot; rank affects only performance.
    """
    spark = entries.sparkSession
    components = create_empty_df(spark, record(node=LONG, component=LONG))
    members = entries.withColumn("component", F.col("node"))
    with passing_steps(spark) as materialize:
        for pass_no in count():
            with passing_steps(spark) as materialize_for_pass:
                members_with_pivots = _with_pivots(
                    members, pass_no, materialize_for_pass
                )
                members, n_pending = write_with_metrics(
                    materialize_for_pass,
                    members_with_pivots,
                    "count_if(NOT is_settled)",
                )
                candidates, n_candidates = write_with_metrics(
                    materialize_for_pass,
                    _generate_pivot_pairs(members, prefilter),
                    "count(*)",
                )
                if n_candidates:
                    links, n_links = write_with_metrics(
                        materialize_for_pass,
                        verify_candidates(candidates).select("pivot", "node"),
                        "count(*)",
                    )
                    if n_links:
                        components = connected_components(
                            links.union(components), jvm_only=True
                        )
                if not n_pending:
                    return components
                pending = (
                    members.filter("NOT is_settled")
                    .select(*entries.columns)
                    .join(components, "node", "left")
                )
                members = materialize(
                    pending.withColumn("component", F.coalesce("component", "node"))
                )


def _with_pivots(
    members: DataFrame, pass_no: int, materialize: DataFrameTransform
) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging this pass's pivots with `is_pivot`.

    `is_settled` marks the members that need no further pass.
    """
    n_pivots = float(_PIVOT_GROWTH_FACTOR**pass_no)
    # A node gets the same value in all its buckets, so buckets with the same members generate the same pairs.
    random_value = (
        F.shiftrightunsigned(F.xxhash64("node", F.lit(pass_no)), 12) / 2.0**52
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min("size").alias("smallest"),
        F.max_by("component", random_value if pass_no else "rank").alias("leading"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    mixed_buckets, max_bucket_size = write_with_metrics(
        materialize, bucket_stats.filter("is_mixed"), "coalesce(max(n_members), 0)"
    )
    in_leading_component = F.col("component") == F.col("leading")
    n_members = F.col("n_members")
    # A random member's component is likely the largest, and pairs within it need no pivot.
    is_pivot = (
        ~in_leading_component & (random_value * n_members < n_pivots)
        if pass_no
        else in_leading_component
    )
    is_settled = is_pivot | (n_members <= max(n_pivots, 2))
    return (
        HotKeys.of(members, ["bucket"], max_bucket_size)
        .join(members, mixed_buckets, by=["node"])
        .filter("reach >= smallest")
        .select(
            *members.columns,
            "n_members",
            is_pivot.alias("is_pivot"),
            is_settled.alias("is_settled")
        )
    )


def _generate_pivot_pairs(members: DataFrame, prefilter: Column | None) -> DataFrame:
    """Generate the distinct (pivot, node) candidate pairs.

    Members are hash-partitioned into tiles and pivots are replicated to each, spreading large buckets across tasks.
    """
    n_tiles = F.ceil(F.col("n_members") / _MEMBERS_PER_TILE)
    tiled_members = members.withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
    pivots = members.filter("is_pivot").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.struct(
            *members.drop(
                "bucket", "rank", "n_members", "is_pivot", "is_settled"
            ).columns
        ).alias("visitor"),
    )
    return (
        tiled_members.join(pivots.hint("merge"), ["bucket", "tile"])
        .filter(
            "component != visitor.component AND size <= visitor.reach AND visitor.size <= reach"
        )
        .filter("NOT is_pivot OR visitor.node < node")
        .filter(F.lit(True) if prefilter is None else prefilter)
        .select(F.col("visitor.node").alias("pivot"), "node")
        .distinct()
    )
