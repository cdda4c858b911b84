"""Detect exact and near-duplicate series, regardless of station location.

The operators take the output of `filter_calendar_years`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.operators.series import explode_shared_months, build_station_series
from gaugeflow.relational.skew import lookup_join, tiled_pair_join

_HASHES_PER_BAND = 4
_LSH_FALSE_NEGATIVE_RATE = 2e-4


def _with_identical_series_groups(stations: DataFrame) -> DataFrame:
    """Add `group_id` (the smallest station id) and `n_stations` for each group of stations with the same `content`."""
    groups = stations.groupBy("content").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("n_stations")
    )
    return lookup_join(stations, groups, ["content"])


def identical_series(years: DataFrame, min_values: int = 12) -> DataFrame:
    """Return the stations whose monthly series exactly matches that of another station."""
    fingerprints = build_station_series(years).select(
        "station_id", "content", "n_values"
    )
    grouped = _with_identical_series_groups(
        materialize(fingerprints.filter(F.col("n_values") >= min_values))
    )
    return grouped.filter("n_stations > 1").select(
        "station_id", "group_id", "n_stations", "n_values"
    )


def _minhash_band_keys(tokens: Column, n_bands: int) -> Column:
    """Compute MinHash LSH band keys for a non-empty array of hashes. Similar sets are likely to share a key."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy().view(np.uint64)
        start_offsets = (
            token_sets.offsets.to_numpy()[:-1] - token_sets.offsets[0].as_py()
        )
        # Multiplying by an odd number permutes the 64-bit integers.
        multipliers = (
            np.random.default_rng(0).integers(
                0, 2**64, (n_bands, _HASHES_PER_BAND), np.uint64
            )
            | 1
        )
        keys = np.zeros((len(token_sets), n_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] = keys[:, band] * multiplier + np.minimum.reduceat(
                hashes * multiplier, start_offsets
            )
        return pa.ListArray.from_arrays(
            np.arange(len(token_sets) + 1) * n_bands, keys.view(np.int64).ravel()
        )

    return compute_band_keys(tokens)


def _explode_shared_buckets(series: DataFrame, threshold: float) -> DataFrame:
    """Return one row per series and shared LSH `bucket`, with the keys of its preceding bands in `earlier`."""
    band_match_probability = min(
        threshold**_HASHES_PER_BAND, 1 - _LSH_FALSE_NEGATIVE_RATE
    )
    n_bands = math.ceil(
        math.log(_LSH_FALSE_NEGATIVE_RATE) / math.log(1 - band_match_probability)
    )

    def hash_observation(discharge: Column, offset: Column) -> Column:
        return F.when(
            discharge.isNotNull(), F.xxhash64(F.col("first_month") + offset, discharge)
        )

    band_keys = _minhash_band_keys(
        F.array_compact(F.transform("series", hash_observation)), n_bands
    )
    signatures = materialize(series.select("station_id", band_keys.alias("keys")))
    buckets = signatures.select("*", F.posexplode("keys").alias("band", "bucket"))
    shared_buckets = lookup_join(
        buckets,
        buckets.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        "left_semi",
    )
    member_expr = "struct(station_id, first_month, series, n_values, slice(keys, 1, band) AS earlier) AS member"
    return shared_buckets.join(series.hint("merge"), "station_id").selectExpr(
        "bucket", member_expr
    )


def _find_similar_series_pairs(series: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct series that meet `threshold`. Each pair is scored once, in its first shared bucket."""
    buckets = materialize_joined(_explode_shared_buckets(series, threshold))
    bucket_pairs = tiled_pair_join(
        buckets.toDF("bucket", "a"),
        buckets.toDF("bucket", "b").hint("merge"),
        ["bucket"],
    )
    candidates = bucket_pairs.filter(
        "a.station_id < b.station_id AND NOT arrays_overlap(a.earlier, b.earlier)"
    ).selectExpr(
        "a",
        "b",
        "a.station_id AS group_a",
        "b.station_id AS group_b",
        "a.n_values + b.n_values AS n_together",
    )
    return (
        explode_shared_months(candidates)
        .filter("value_a = value_b")
        .groupBy("group_a", "group_b", "n_together")
        .agg(F.count("*").cast("int").alias("n_equal"))
        .selectExpr(
            "group_a",
            "group_b",
            "n_equal",
            "n_equal / (n_together - n_equal) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def similar_series_search(
    years: DataFrame, threshold: float = 0.7, min_values: int = 12
) -> DataFrame:
    """Find station pairs whose (month, value) sets have a Jaccard similarity of at least `threshold`.

    Identical series are deduplicated before the search and are always found. Any other pair is missed with
    a probability of at most 0.0002. The similarity of every returned pair is exact.
    """
    series = materialize(
        build_station_series(years).filter(F.col("n_values") >= min_values)
    )
    members = materialize_joined(
        _with_identical_series_groups(
            series.select("station_id", "content", "n_values")
        )
    )
    representatives = members.filter("station_id = group_id")
    within_group_pairs = representatives.filter("n_stations > 1").selectExpr(
        "group_id", "group_id", "n_values", "1D"
    )
    distinct_series = series.join(representatives, "station_id", "left_semi")
    pairs = materialize_joined(
        _find_similar_series_pairs(distinct_series, threshold).union(within_group_pairs)
    )
    for side in ("a", "b"):
        stations = members.select("group_id", "station_id").toDF(f"group_{side}", side)
        pairs = tiled_pair_join(pairs, stations, [f"group_{side}"])
    return pairs.filter("group_a != group_b OR a < b").selectExpr(
        "least(a, b) AS station_a",
        "greatest(a, b) AS station_b",
        "n_equal",
        "similarity",
    )
