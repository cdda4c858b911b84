import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeflow.llm.lookup_kmeans import KMeansConfig, cluster_vectors
from gaugeflow.llm.queries import embedding_clusters, read_input
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DOUBLE, LONG, record
from tests.llm.corpus import collect_multiset

VECTORS_SCHEMA = record(vec_id=LONG, embedding=ArrayType(DOUBLE))
INVALID_VECTORS = list(
    enumerate(
        [None, [], [0.0] * 3, [0.0, None], [math.nan, 0.0], [0.0, -math.inf]], 900
    )
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Run k-means in plain Python and return the (vec_id, cluster, distance) assignments and the centroids."""

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )[::-1]

    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in embedding])
        for vec_id, embedding in rows
    ]
    hash_ordered = sorted(
        (vec_id is None, sha256(f"{config.seed}:{vec_id}"), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for *_, vector in hash_ordered[: config.clusters]]
    for _ in range(config.rounds):
        members_by_cluster = {}
        for _, vector in vectors:
            members_by_cluster.setdefault(find_nearest_centroid(vector)[0], []).append(
                vector
            )
        for cluster, members in members_by_cluster.items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    ], centroids


@pytest.mark.parametrize(
    "clusters, magnitude", [(5, 0.01), (70, 1.0), (200, 1.0), (4, 1e5), (4, 1e15)]
)
def test_clustering_matches_reference_with_ties_edge_cases_and_large_values(
    spark, clusters, magnitude
):
    rng = random.Random(0)
    config = KMeansConfig(clusters, dimensions=2, rounds=2)
    rows = [
        (vec_id, [rng.uniform(-magnitude, magnitude) for _ in range(2)])
        for vec_id in [*range(100), None, 7]
    ]
    rows += rows[:10]
    vectors_df = (
        create_literal_df(spark, rows + INVALID_VECTORS, VECTORS_SCHEMA)
        .repartition(3)
        .withColumn("cluster", F.lit("own"))
    )
    result, (assignments, centroids) = cluster_vectors(
        vectors_df, config
    ), reference_kmeans(rows, config)
    assert collect_multiset(result.members, "*") == Counter(
        (*row[:2], row[2] if row[2] < 2**63 else None) for row in assignments
    )
    sizes = Counter(cluster for _, cluster, _ in assignments)
    actual_clusters = [
        (row.centroid, row.n_members) for row in sorted(result.clusters.collect())
    ]
    assert actual_clusters == [
        (centroid, sizes[cluster]) for cluster, centroid in enumerate(centroids)
    ]


def test_query_adds_inertias_and_centroid_digest(spark, small_data_dir):
    rows = (
        read_input(spark, small_data_dir, "embeddings")
        .select(*VECTORS_SCHEMA.names)
        .collect()
    )
    assignments, centroids = reference_kmeans(rows, KMeansConfig())
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = Counter(
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    )
    assert collect_multiset(embedding_clusters(spark, small_data_dir), "*") == expected


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_empty_or_invalid_input_returns_no_clusters(spark, rows):
    result = cluster_vectors(
        create_literal_df(spark, rows, VECTORS_SCHEMA), KMeansConfig(dimensions=2)
    )
    assert result.members.collect() == result.clusters.collect() == []
