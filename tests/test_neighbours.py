import math
import random
from itertools import combinations

import pytest

from gaugeflow.operators import neighbours, thinning
from gaugeflow.plans import geography
from gaugeflow.plans.shared_sql import SCREENING_CTES
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import DOUBLE, INT, TEXT, record
from tests.builders import collect_sorted
from tests.tables import run_sql

POINTS_SCHEMA = record(station_id=TEXT, x=DOUBLE, y=DOUBLE, n_values=INT)


def make_edge_case_points() -> list[tuple]:
    """Generate coincident points, a sub-millimetre cluster, a grid with distance ties, random points and outliers."""
    rng = random.Random(3)
    positions = [(0.0, 0.0)] * 60 + [(-0.0, 0.0), (7e6, 2e6), (-1e15, 3.0)]
    positions += [
        (9000 + rng.random() / 1000, -9000 + rng.random() / 1000) for _ in range(30)
    ]
    positions += [(300.0 * i, 400.0 * j) for i in range(-3, 4) for j in range(-3, 4)]
    positions += [(rng.uniform(-1e4, 1e4), rng.uniform(-1e4, 1e4)) for _ in range(50)]
    rng.shuffle(positions)
    return [(f"S{n:03}", x, y, rng.randint(0, 5)) for n, (x, y) in enumerate(positions)]


def gap(point_a: tuple, point_b: tuple) -> float:
    dx = point_a[1] - point_b[1]
    dy = point_a[2] - point_b[2]
    return math.sqrt(dx * dx + dy * dy)


def greedy_selection(points: list[tuple], radius: float) -> list[tuple]:
    selected, result = [], []
    for point in sorted(points, key=lambda point: (-point[3], point[0])):
        covered_by = next(
            (other[0] for other in selected if gap(point, other) <= radius), None
        )
        if covered_by is None:
            selected.append(point)
        result.append((point[0], point[3], covered_by is None, covered_by))
    return sorted(result)


@pytest.mark.parametrize(
    "points",
    [make_edge_case_points(), [("A", 0, 0, 0), ("B", 0, 0, 0), ("C", 3, 4, 0)]],
)
def test_nearest_stations_match_brute_force(strained, points):
    expected = []
    for point in points:
        ranked = sorted(
            (gap(point, other), other[0]) for other in points if other is not point
        )
        expected += [
            (point[0], rank, other, distance_m)
            for rank, (distance_m, other) in enumerate(ranked[:3], 1)
        ]
    assert (
        collect_sorted(
            neighbours.nearest_stations(
                create_literal_df(strained, points, POINTS_SCHEMA)
            )
        )
        == expected
    )


def test_nearest_in_any_period_matches_brute_force_per_period(strained):
    rng = random.Random(5)
    sample_fractions = {1850: 0.02, 1956: 0.1, 1957: 0.5, 2019: 0.3, 2020: 0.9}
    points_by_year = {
        year: [point for point in make_edge_case_points() if rng.random() < fraction]
        for year, fraction in sample_fractions.items()
    }
    points_by_year |= {
        1900: make_edge_case_points()[:1],
        2000: make_edge_case_points()[:3],
    }
    expected = set()
    for points in points_by_year.values():
        for point in points:
            ranked = sorted(
                (gap(point, other), other[0]) for other in points if other is not point
            )
            expected |= {(point[0], other) for _, other in ranked[:3]}
    rows = [
        (*point[:3], year)
        for year, points in points_by_year.items()
        for point in points
    ]
    points_df = create_literal_df(
        strained, rows, record(station_id=TEXT, x=DOUBLE, y=DOUBLE, year=INT)
    )
    assert collect_sorted(
        neighbours.nearest_in_any_period(points_df, 3, "year")
    ) == sorted(expected)
    assert neighbours.nearest_in_any_period(
        points_df.filter("year < 0"), 3, "year"
    ).isEmpty()


def test_close_pairs_radius_is_inclusive(strained):
    points = make_edge_case_points()
    pairs = neighbours.close_pairs(
        neighbours.drop_isolated(
            create_literal_df(strained, points, POINTS_SCHEMA), 500.0
        ),
        500.0,
    )
    expected = [
        (a[0], b[0], gap(a, b)) for a, b in combinations(points, 2) if gap(a, b) <= 500
    ]
    assert any(distance_m == 500 for _, _, distance_m in expected)
    assert (
        collect_sorted(pairs, "a.station_id", "b.station_id", "distance_m") == expected
    )


def test_thinning_matches_greedy_selection_on_coincident_points_and_long_descending_rank_chains(
    strained,
):
    points = make_edge_case_points() + [
        (f"T{n}", 1e5 + 2000.0 * n, 0.0, 100 - n) for n in range(7)
    ]
    points += [(f"U{n:04}", 3.5e5 + 100.0 * n, 5e4, 12) for n in range(3000)]
    thinned = thinning.thin_station_network(
        create_literal_df(strained, points, POINTS_SCHEMA)
    )
    assert collect_sorted(thinned) == greedy_selection(points, 2000)


def test_thinning_matches_greedy_selection_on_screened_stations(spark, data_dir):
    statement = f"""
        WITH {SCREENING_CTES} SELECT station_id, x, y, coalesce(n_values, 0) AS n
        FROM kept_stations LEFT JOIN lengths USING (station_id) WHERE x + y IS NOT NULL"""
    points = [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
    assert collect_sorted(
        geography.thin_station_network(spark, data_dir)
    ) == greedy_selection(points, 2000)
