"""Detect and deduplicate stations that gauge the same site: nearby stations with highly correlated discharge.

The operators take catalog entries and the output of `filter_calendar_years`. Series are only built for
stations that have another station nearby.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.functions.dates import month_number_to_date
from gaugeflow.functions.geometry import grid_cell_index
from gaugeflow.operators import neighbours
from gaugeflow.operators.catalog import get_station_positions
from gaugeflow.operators.neighbours import CELL_KEY
from gaugeflow.operators.readings import filter_years_by_stations
from gaugeflow.operators.series import (
    record_length_sort_key,
    explode_shared_months,
    build_station_series,
)
from gaugeflow.relational.graphs import connected_components
from gaugeflow.relational.skew import lookup_join, get_max_rows_per_task

# Edges are partitioned into square districts and merged locally first. At this width, few components cross a boundary.
_DISTRICT_SIZE_METRES = 50_000


@dataclass(frozen=True)
class DuplicateRule:
    """Thresholds for treating two stations as duplicates."""

    radius_m: float = 500.0
    min_shared_months: int = 12
    min_correlation: float = 0.98


def _load_nearby_series(
    entries: DataFrame, years: DataFrame, radius_m: float
) -> DataFrame:
    points = materialize(
        neighbours.drop_isolated(get_station_positions(entries), radius_m)
    )
    series = build_station_series(
        filter_years_by_stations(years, points, points.count())
    )
    return points.join(series.hint("merge"), "station_id", "left").fillna(
        {"n_values": 0}
    )


def _correlate_pairs(pairs: DataFrame, **group_columns: Column) -> DataFrame:
    """Compute the shared month count (`n_shared`) and `correlation` of each pair, identified by `group_columns`."""
    # `corr` raises on a constant series, whereas this expression returns null.
    pearson_r = "try_divide(covar_pop(value_a, value_b), stddev_pop(value_a) * stddev_pop(value_b))"
    shared_months = explode_shared_months(pairs.withColumns(group_columns))
    return shared_months.groupBy(*group_columns).agg(
        F.expr("int(count(value_a)) AS n_shared"),
        F.expr(f"signum({pearson_r}) * least(abs({pearson_r}), 1) AS correlation"),
    )


def near_duplicate_stations(
    entries: DataFrame, years: DataFrame, radius_m: float = DuplicateRule.radius_m
) -> DataFrame:
    """Return every pair of stations within `radius_m`, with the Pearson correlation over their shared months."""
    stations = materialize_joined(
        _load_nearby_series(entries, years, radius_m).drop("content")
    )
    return _correlate_pairs(
        neighbours.close_pairs(stations, radius_m),
        station_a=F.col("a.station_id"),
        station_b=F.col("b.station_id"),
        distance_m=F.col("distance_m"),
        n_a=F.col("a.n_values"),
        n_b=F.col("b.n_values"),
    )


def _get_candidate_series(
    entries: DataFrame, years: DataFrame, rule: DuplicateRule
) -> DataFrame:
    """Return the stations that could have a duplicate, with their series and `rank` (longest record first)."""
    can_correlate = (F.col("n_values") >= rule.min_shared_months) & (
        F.array_min("series") < F.array_max("series")
    )
    stations = _load_nearby_series(entries, years, rule.radius_m).filter(can_correlate)
    return materialize_joined(stations.withColumn("rank", record_length_sort_key()))


def _build_duplicate_links(pairs: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Return an edge for each nearby pair that satisfies `rule`: the `loser` and `winner` ranks and a `district`."""
    correlated = _correlate_pairs(
        pairs,
        loser=F.greatest("a.rank", "b.rank"),
        winner=F.least("a.rank", "b.rank"),
        district=_district_key("a.x", "a.y"),
    )
    is_duplicate = (F.col("n_shared") >= rule.min_shared_months) & (
        F.col("correlation") >= rule.min_correlation
    )
    return correlated.filter(is_duplicate).select("loser", "winner", "district")


def _district_key(x: str, y: str) -> Column:
    return F.hash(
        grid_cell_index(x, _DISTRICT_SIZE_METRES),
        grid_cell_index(y, _DISTRICT_SIZE_METRES),
    )


def _with_leader(stations: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Add `leader`, the best rank among the station itself and those of its duplicates that are cheap to find.

    Only the top-ranked station of each nearby cell and the top-ranked station with an identical series
    in the same cell are considered.
    """
    with_cells = neighbours.with_tight_cell(stations, rule.radius_m)
    best_per_cell = with_cells.groupBy(*CELL_KEY).agg(
        F.min("rank")["station_id"].alias("station_id")
    )
    candidate_pairs = neighbours.distance_join(
        stations, stations.join(best_per_cell, "station_id", "left_semi"), rule.radius_m
    )
    best_correlated = (
        _build_duplicate_links(candidate_pairs, rule)
        .groupBy("loser.station_id")
        .agg(F.min("winner").alias("rival"))
    )
    best_identical = with_cells.groupBy(*CELL_KEY, "content").agg(
        F.min("rank").alias("twin")
    )
    joined = lookup_join(with_cells, best_identical, [*CELL_KEY, "content"]).join(
        best_correlated, "station_id", "left"
    )
    return materialize_joined(
        joined.select(*stations.columns, F.least("twin", "rival").alias("leader"))
    )


def _links(stations: DataFrame, rule: DuplicateRule) -> DataFrame:
    """Build enough edges to connect all duplicates and link each station to the best duplicate that outranks it.

    In dense cells, stations that share a leader are not compared with each other, since the leader already
    connects and outranks them all. A large cluster of duplicates thus needs one edge per station, not per pair.
    """
    skew_threshold = math.isqrt(get_max_rows_per_task(stations.sparkSession))
    cell_sizes = (
        neighbours.with_tight_cell(stations, rule.radius_m).groupBy(*CELL_KEY).count()
    )
    if cell_sizes.filter(F.col("count") > skew_threshold).isEmpty():
        return _build_duplicate_links(
            neighbours.close_pairs(stations, rule.radius_m), rule
        )
    with_leaders = _with_leader(stations, rule)
    clusters = with_leaders.groupBy("leader").agg(
        F.when(F.count("*") > skew_threshold, F.col("leader.station_id")).alias("crowd")
    )
    remaining_pairs = neighbours.close_pairs(
        lookup_join(with_leaders, clusters, ["leader"]),
        rule.radius_m,
        except_within="crowd",
    )
    leader_edges = with_leaders.filter("leader != rank").select(
        "rank", "leader", _district_key("x", "y")
    )
    return _build_duplicate_links(remaining_pairs, rule).union(leader_edges)


def keep_longest_record(
    entries: DataFrame, years: DataFrame, rule: DuplicateRule = DuplicateRule()
) -> DataFrame:
    """Return each station that is outranked by a duplicate, with its top-ranked duplicate as `kept_id`."""
    edges = _links(_get_candidate_series(entries, years, rule), rule)
    superseded = edges.groupBy("loser").agg(F.min("winner").alias("kept"))
    return superseded.selectExpr(
        "loser.station_id",
        "kept.station_id AS kept_id",
        "-loser.shortness AS n_values",
        "-kept.shortness AS kept_n_values",
    )


def _group_duplicate_series(
    entries: DataFrame, years: DataFrame, rule: DuplicateRule
) -> DataFrame:
    """Return the series of all stations that have a duplicate, with their `group_id`, `group_size` and `kept_id`."""
    stations = _get_candidate_series(entries, years, rule)
    edges = (
        _links(stations, rule)
        .hint("rebalance", "district")
        .select("loser.station_id", "winner.station_id")
    )
    components = connected_components(edges).toDF("station_id", "group_id")
    members = materialize_joined(stations.join(components, "station_id"))
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("rank")["station_id"].alias("kept_id")
    )
    return lookup_join(members, groups, ["group_id"])


def duplicate_station_groups(
    entries: DataFrame, years: DataFrame, rule: DuplicateRule = DuplicateRule()
) -> DataFrame:
    """Group duplicates into connected components and mark the station with the longest record in each as kept."""
    return _group_duplicate_series(entries, years, rule).selectExpr(
        "station_id",
        "group_id",
        "group_size",
        "n_values",
        "station_id = kept_id AS is_kept",
    )


def splice_duplicate_series(
    entries: DataFrame, years: DataFrame, rule: DuplicateRule = DuplicateRule()
) -> DataFrame:
    """Return the series of each group's kept station, filling each gap from the top-ranked duplicate with a value."""
    values = _group_duplicate_series(entries, years, rule).select(
        "*", F.posexplode("series").alias("offset", "discharge")
    )
    best_per_month = (
        values.filter("discharge IS NOT NULL")
        .groupBy(
            "kept_id",
            month_number_to_date(F.col("first_month") + F.col("offset")).alias(
                "obs_date"
            ),
        )
        .agg(F.min(F.struct("rank", "discharge")).alias("best"))
    )
    return best_per_month.selectExpr(
        "kept_id AS station_id",
        "obs_date",
        "best.discharge",
        "best.rank.station_id AS source_id",
    )
