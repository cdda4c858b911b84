import math
import random

import pytest

from gaugeflow.operators import numbering, regions
from gaugeflow.plans import geography, geography_sql
from gaugeflow.schemas import (
    GAUGE_STATIONS_SCHEMA,
    INT,
    LONG,
    REGION_VERTICES_SCHEMA,
    TEXT,
    record,
)
from tests.builders import (
    entry,
    make_rectangle,
    make_ring,
    store,
    table,
    collect_sorted,
)
from tests.tables import assert_same_table, run_sql


def test_assign_region_handles_boundaries_holes_overlaps_and_ties(spark):
    vertices = [
        *make_rectangle(0, 0, 0, 4, 4),
        *make_rectangle(0, 1, 1, 3, 3, ring_no=1),
        *make_rectangle(1, 3.5, 0, 8, 4)[:-1],
        *make_rectangle(2, 10, 0, 11, 1),
        *make_rectangle(2, 1.75, 1.75, 2.25, 2.25, piece_no=1),
    ]
    cases = {
        "plainly inside": (0.5, 0.5, "inside", 0, 0),
        "inside two": (3.75, 2, "inside", 0, 0),
        "on one border and inside another": (4, 2, "inside", 1, 0),
        "on a border": (0, 2, "nearest", 0, 0),
        "on a top corner": (8, 4, "nearest", 1, 0),
        "level with a corner of the hole": (0.5, 1, "inside", 0, 0),
        "on an island in a hole": (2, 2, "inside", 2, 0),
        "in a hole, whose ring is ignored": (1.125, 2, "nearest", 2, 0.625),
        "midway between two": (9, 0.5, "nearest", 1, 1),
        "beyond any grid": (-3000, -4000, "nearest", 0, 5000),
        "half a position": (None, 2, "none", None, None),
        "not a number": (math.nan, math.inf, "none", None, None),
    }
    entries = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [entry(name, lon=case[0], lat=case[1]) for name, case in cases.items()],
    )
    assigned = regions.assign_region(
        entries, regions.prepare_regions(table(spark, REGION_VERTICES_SCHEMA, vertices))
    )
    expected = sorted((name, *case[2:]) for name, case in cases.items())
    assert (
        collect_sorted(assigned, "station_id", "match_kind", "poly_id", "distance_deg")
        == expected
    )


@pytest.mark.parametrize("name", ["stations_in_polygons", "nearest_polygon"])
def test_shuffle_joins_match_brute_force_across_polygon_sizes(strained, tmp_path, name):
    rng, vertices = random.Random(2), []
    for poly_id in range(30):
        size, n_corners = 2.0 ** rng.randint(-4, 7), rng.choice([3, 5, 17, 90])
        lon, lat = rng.uniform(-6, 6), rng.uniform(-6, 6)
        polar_coords = [
            (2 * math.pi * k / n_corners, size * rng.uniform(0.3, 1))
            for k in range(n_corners)
        ]
        corners = [
            (lon + r * math.cos(angle), lat + r * math.sin(angle))
            for angle, r in polar_coords
        ]
        vertices += make_ring(
            poly_id, [(round(x * 256) / 256, round(y * 256) / 256) for x, y in corners]
        )
    points = [(vertex["lon"], vertex["lat"]) for vertex in rng.sample(vertices, 100)]
    points += [
        (x + rng.gauss(0, sigma), y + rng.gauss(0, sigma))
        for x, y in points
        for sigma in (0.02, 1, 300)
    ]
    store(tmp_path / "region_vertices.parquet", REGION_VERTICES_SCHEMA, vertices)
    store(
        tmp_path / "gauge_stations.parquet",
        GAUGE_STATIONS_SCHEMA,
        [entry("S", lon=lon, lat=lat) for lon, lat in points],
    )
    expected = run_sql(tmp_path, getattr(geography_sql, name.upper()))
    assert_same_table(
        getattr(geography, name)(strained, str(tmp_path)).toArrow(), expected
    )


def test_exhausted_region_is_reported_and_does_not_overflow_its_number_range(strained):
    codes = [(6, 20), (None, None), *[(6, 19)] * 10_001, (5, 120)]
    schema = record(basin_code=TEXT, row_pos=LONG, wmo_reg=INT, wmo_subreg=INT)
    stations = table(
        strained,
        schema,
        [dict(zip(schema.names, ("A", n, *code))) for n, code in enumerate(codes)],
    )
    numbered = numbering.number_stations(stations)
    expected = [6209998, None, *range(6199998, 6189999, -1), None, None, 6209997]
    assert collect_sorted(numbered, "station_index", "number") == list(
        enumerate(expected)
    )
    assert collect_sorted(numbering.exhausted_regions(numbered)) == [(619, 2)]
