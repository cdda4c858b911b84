import math

from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.river_network import infer_river_network
from gaugeflow.plans import geography
from gaugeflow.plans.inputs import Inputs
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA
from tests.builders import entry, table, collect_sorted, make_year_rows


def test_links_gauges_along_rivers_and_at_confluences_and_checks_water_balance(spark):
    def make_gauge(
        station_id: str,
        river: str,
        area: float | None,
        offset_km: float,
        altitude: float,
        **fields: object,
    ) -> dict:
        return entry(
            station_id,
            river=river,
            area=area,
            x=6e5 + 1000 * offset_km,
            altitude=altitude,
            **fields,
        )

    entries = [
        make_gauge("SOURCE", "La Sèvre", 50, 0, 400),
        make_gauge("MISPLACED", "la sevre\n", 100, 7000, 300, lon=68.0),
        make_gauge("MIDDLE", "La Sèvre", 400, 20, 200),
        make_gauge("MOUTH", "La Sèvre", 450, 30, 100),
        make_gauge("TRIBUTARY", "Le Ru", 120, 28, 250),
        make_gauge("NAMESAKE", "Le Ru", 130, 500, 50),
        make_gauge("OTHER BASIN", "La Sèvre", 900, 31, 10, basin_code="B"),
        make_gauge("NO AREA", "La Sèvre", None, 10, 300),
    ]
    flows = {
        "SOURCE": [1.0] * 5,
        "MISPLACED": [2.0] * 24,
        "TRIBUTARY": [3.0] * 12,
        "MIDDLE": [6.0] * 24,
    }
    flows["MOUTH"] = [4.0] * 24
    network = infer_river_network(
        table(spark, GAUGE_STATIONS_SCHEMA, entries), make_year_rows(spark, flows)
    )
    columns = (
        "station_id",
        "downstream_id",
        "link_kind",
        "outlet_id",
        "n_upstream",
        "mean_inflow",
        "balance",
    )
    assert collect_sorted(network, *columns) == [
        ("MIDDLE", "MOUTH", "same_river", "MOUTH", 3, 5, "consistent"),
        ("MISPLACED", "MIDDLE", "same_river", "MOUTH", 1, 1, "unchecked"),
        ("MOUTH", None, None, "MOUTH", 4, 6, "losing"),
        ("NAMESAKE", None, None, "NAMESAKE", 0, None, "headwater"),
        ("OTHER BASIN", None, None, "OTHER BASIN", 0, None, "headwater"),
        ("SOURCE", "MISPLACED", "same_river", "MOUTH", 0, None, "headwater"),
        ("TRIBUTARY", "MIDDLE", "confluence", "MOUTH", 0, None, "headwater"),
    ]


def test_finds_downstream_gauge_despite_many_closer_ineligible_gauges(strained):
    ineligible_fields = [
        {"basin_code": "B", "area": 900.0},
        {"area": 10.0},
        {"area": 900.0, "altitude": 999.0},
    ]
    entries = [
        entry(f"UNFIT{n}", river=None, x=6e5 + 100 * n, **ineligible_fields[n % 3])
        for n in range(21)
    ]
    entries += [
        entry("TRIBUTARY"),
        entry("MAIN", river="Le Fleuve", area=900.0, x=6e5 + 90_000),
    ]
    network = infer_river_network(
        table(strained, GAUGE_STATIONS_SCHEMA, entries), make_year_rows(strained, {})
    )
    assert collect_sorted(
        network.filter("station_id = 'TRIBUTARY'"), "downstream_id", "link_kind"
    ) == [("MAIN", "confluence")]


def test_confluences_match_brute_force_on_input_catalog(spark, data_dir):
    locations = get_first_entries(
        Inputs(spark, data_dir).stations, "x", "y", "altitude", "lon", "lat"
    )
    in_bounds = (
        locations.filter("(lon < -9 OR lon > 13 OR lat < 3 OR lat > 54) IS NOT TRUE")
        .drop("lon", "lat")
        .dropna()
    )
    gauges = (
        geography.infer_river_network(spark, data_dir)
        .join(in_bounds, "station_id", "left")
        .collect()
    )
    upstream_areas = {
        gauge.downstream_id: gauge.area
        for gauge in gauges
        if gauge.link_kind == "same_river"
    }
    located_gauges = [gauge for gauge in gauges if gauge.x is not None]
    for terminal in (
        gauge for gauge in located_gauges if gauge.link_kind != "same_river"
    ):
        candidates = [
            (distance_m, candidate.station_id)
            for candidate in located_gauges
            if candidate.basin_code == terminal.basin_code
            and candidate.altitude <= terminal.altitude
            if candidate.area - upstream_areas.get(candidate.station_id, 0)
            > terminal.area
            if (
                distance_m := math.dist(
                    (terminal.x, terminal.y), (candidate.x, candidate.y)
                )
            )
            <= max(2800 * candidate.area**0.6, 20_000)
        ]
        assert terminal.downstream_id == min(candidates, default=(None, None))[1]
    assert any(gauge.link_kind == "confluence" for gauge in gauges)
