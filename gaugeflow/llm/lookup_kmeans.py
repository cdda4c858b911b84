"""Exact k-means on small-integer vectors, using scalar lookup tables to compute distances.

Quantised embeddings have few distinct values per dimension, so each block of vectors is dictionary-encoded and
stored once. Each iteration builds a lookup table of the squared differences between those values and the centroids,
and a vector's distances are the sum of one table row per dimension. The arithmetic is exact, so the result does not
depend on the partitioning.

Vectors are never shuffled. Each task sums its own blocks, and the driver collects one sum per centroid and dimension.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeflow.llm.batches import lengths_to_offsets, offsets_to_row_indices
from gaugeflow.llm.steps import passing_steps, store
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import INT, LONG, record

_MAX_LONG = (1 << 63) - 1

# Upper bound on clusters * dimensions, since the centroids are sent to every task.
_MAX_CENTROID_VALUES = 1 << 23

# Centroids are processed in batches of this size, which bounds the lookup table regardless of the cluster count.
_CENTROIDS_PER_TABLE = 64


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for `rounds` iterations of Lloyd's algorithm on vectors of length `dimensions`.

    Each component x is quantised to floor(`scale` * x). The initial centroids are the `clusters` vectors with the
    smallest SHA-256 of `<seed>:<vec_id>`, in that order.
    """

    clusters: int = 40
    dimensions: int = 64
    scale: int = 256
    rounds: int = 5
    seed: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions) < 1
            or self.clusters * self.dimensions > _MAX_CENTROID_VALUES
        ):
            raise ValueError(
                f"{self} needs centroids of 1 to {_MAX_CENTROID_VALUES} numbers in all"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: `members` (vec_id, cluster, distance) and `clusters` (cluster, centroid, n_members, inertia)."""

    members: DataFrame
    clusters: DataFrame


def _smallest_exact_dtype(max_value: int) -> type:
    """Return the narrowest of int32, int64 and object that can represent `max_value` exactly."""
    return next(
        (dtype for dtype in (np.int32, np.int64) if max_value <= np.iinfo(dtype).max),
        object,
    )


@dataclass(frozen=True)
class _Block:
    """A dictionary-encoded block of vectors.

    Dimension d has the distinct values `values[bounds[d]:bounds[d + 1]]`, and `codes[d]` holds each vector's index
    into that slice.
    """

    values: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "_Block":
        values, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        counts = list(map(len, values))
        return cls(
            np.concatenate(values),
            lengths_to_offsets(counts),
            np.array(codes, np.min_scalar_type(max(counts) - 1)),
        )

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> "_Block":
        return cls(**np.load(io.BytesIO(packed.as_py())))

    def pack(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        value_range = int(max(self.values.max(), centroids.max())) - int(
            min(self.values.min(), centroids.min())
        )
        dtype = _smallest_exact_dtype(len(self.codes) * value_range**2)
        values = self.values.astype(object) if dtype is object else self.values
        clusters, distances = 0, None
        for batch_start in range(0, len(centroids), _CENTROIDS_PER_TABLE):
            centroid_values = centroids[
                batch_start : batch_start + _CENTROIDS_PER_TABLE
            ].T[offsets_to_row_indices(self.bounds)]
            lookup_table = ((values[:, None] - centroid_values) ** 2).astype(dtype)
            batch_distances = np.zeros(
                (self.codes.shape[1], lookup_table.shape[1]), dtype
            )
            for offset, codes in zip(self.bounds, self.codes):
                batch_distances += lookup_table[offset:].take(codes, axis=0)
            batch_min = batch_distances.min(axis=1)
            clusters = np.where(
                True if distances is None else batch_min < distances,
                batch_start + batch_distances.argmin(axis=1),
                clusters,
            )
            distances = (
                batch_min if distances is None else np.minimum(distances, batch_min)
            )
        return clusters, distances

    def sums(self, clusters: np.ndarray, n_clusters: int) -> np.ndarray:
        """Return the sum of each cluster's vectors, as Python integers."""
        vectors = self.values[self.codes.T + self.bounds[:-1]]
        dtype = _smallest_exact_dtype(
            len(vectors) * max(int(self.values.max()), -int(self.values.min()))
        )
        cluster_ids, counts = np.unique(clusters, return_counts=True)
        totals = np.zeros((n_clusters, vectors.shape[1]), object)
        totals[cluster_ids] = np.add.reduceat(
            vectors[np.argsort(clusters)].astype(dtype), lengths_to_offsets(counts)[:-1]
        )
        return totals


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = _Block.of(batch["vector"].flatten().to_numpy().reshape(len(batch), -1))
        ids = pa.ListArray.from_arrays([0, len(batch)], batch["vec_id"])
        yield pa.record_batch({"vec_ids": ids, "block": [block.pack()]})


def _sum_cluster_members(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    for block in (
        _Block.unpack(packed) for batch in batches for packed in batch["block"]
    ):
        clusters, _ = block.nearest(centroids)
        totals += block.sums(clusters, len(centroids))
        counts += np.bincount(clusters, minlength=len(centroids))
    clusters, dimensions = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
    sums = pa.array(totals[clusters, dimensions].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {
            "cluster": clusters,
            "dimension": dimensions,
            "total": sums,
            "n": counts[clusters],
        }
    )


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, packed in zip(batch["vec_ids"], batch["block"]):
            clusters, distances = _Block.unpack(packed).nearest(centroids)
            overflow_mask = distances > _MAX_LONG
            nullable_distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            yield pa.record_batch(
                {
                    "vec_id": ids.values,
                    "cluster": clusters.astype(np.int32),
                    "distance": nullable_distances,
                }
            )


def _update_centroids(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    schema = "cluster long, dimension long, total decimal(38, 0), n long"
    partial_sums = blocks.select("block").mapInArrow(
        partial(_sum_cluster_members, centroids), schema
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, n in (
        partial_sums.groupBy("cluster", "dimension").sum("total", "n").collect()
    ):
        new_centroids[cluster, dimension] = int(total) // n
    return new_centroids


def _quantise_embedding(config: KMeansConfig) -> Column:
    """Scale and floor each embedding component. `floor` clamps values outside the range of a long."""
    return F.transform(
        "embedding", lambda component: F.floor(component * config.scale)
    ).alias("vector")


def cluster_vectors(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on the rows (vec_id, embedding), with a final assignment step after the last iteration.

    Each centroid is updated to the floor of its members' mean, or left unchanged if its cluster is empty. Ties go to
    the lowest cluster index. Vectors that are null, have the wrong length or contain a null or non-finite component
    are dropped. If there are fewer vectors than clusters, each vector seeds one cluster. Duplicate rows all count.
    When choosing initial centroids, rows with the same id are ordered by vector and null ids sort last. A distance
    or inertia that overflows a long is null, but the assignment is still exact. Other columns are ignored, and empty
    input produces no members and no clusters.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(
        (F.size("embedding") == config.dimensions) & is_finite
    )
    sampling_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("draw")
    seed_vectors = (
        valid_vectors.select(sampling_key, "embedding")
        .orderBy(F.asc_nulls_last("draw"), "embedding")
        .limit(config.clusters)
    )
    centroids = np.array(
        [
            row.vector
            for row in seed_vectors.select(_quantise_embedding(config)).collect()
        ],
        np.int64,
    )
    with passing_steps(embeddings.sparkSession) as materialize:
        quantised = valid_vectors.select("vec_id", _quantise_embedding(config))
        blocks = materialize(
            quantised.mapInArrow(_pack_blocks, "vec_ids array<long>, block binary")
        )
        for _ in range(config.rounds if len(centroids) else 0):
            centroids = _update_centroids(centroids, blocks)
        members = store(
            blocks.mapInArrow(
                partial(_assign_clusters, centroids),
                "vec_id long, cluster int, distance long",
            )
        )
    schema = record(cluster=INT, centroid=ArrayType(LONG))
    centroids_df = create_literal_df(
        embeddings.sparkSession, enumerate(centroids.tolist()), schema
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("n"), strict_sum("distance").alias("total")
    )
    metric_exprs = "nvl(n, 0) AS n_members", "nvl2(n, total, 0) AS inertia"
    return ClusteringResult(
        members,
        store(
            centroids_df.join(cluster_stats, "cluster", "left").selectExpr(
                *schema.names, *metric_exprs
            )
        ),
    )


def strict_sum(column: str) -> Column:
    """Sum `column`, returning null on overflow or if any value is null."""
    return F.when(F.count(column) == F.count("*"), F.try_sum(column))
