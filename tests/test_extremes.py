import math
from datetime import date
from statistics import NormalDist

import pytest

from gaugeflow.operators.extremes import flow_return_levels, track_regional_droughts
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA
from tests.builders import entry, table, collect_sorted, make_year_rows


def test_return_levels_use_complete_years_and_handle_zero_flow(spark):
    def make_monthly_flows(*annual_extremes: tuple[float | None, float]) -> list:
        return [value for low, high in annual_extremes for value in [low] + [high] * 11]

    flows = {
        "VARIED": make_monthly_flows(
            *[(math.exp(-1), 90.0), (math.exp(1), 110.0)] * 4,
            (1.0, 100.0),
            (0.0, 100.0),
            (-1.0, 1e6)
        ),
        "STEADY": make_monthly_flows(*[(2.0, 5.0)] * 10),
        "SHORT": make_monthly_flows(*[(2.0, 5.0)] * 9, (None, 5.0)),
    }
    levels = {
        row[:2]: row[2:]
        for row in collect_sorted(flow_return_levels(make_year_rows(spark, flows)))
    }
    assert len(levels) == 10
    assert levels["STEADY", 50] == pytest.approx((10, 2, 5))
    # The logs of the nonzero minima have mean 0 and stddev 1; 0.719445 and 1.304551 are the tabulated Gumbel factors.
    maxima_stddev = math.sqrt(800 / 9)
    assert levels["VARIED", 5] == pytest.approx(
        (10, math.exp(NormalDist().inv_cdf(1 / 9)), 100 + 0.719445 * maxima_stddev)
    )
    assert levels["VARIED", 10] == pytest.approx(
        (10, 0, 100 + 1.304551 * maxima_stddev)
    )


def test_droughts_connect_diagonal_cells_or_consecutive_months_but_not_both_at_once(
    strained,
):
    positions_and_dry_months = {
        "WEST": (-0.1, 46.1, [11, 12]),
        "WET NEIGHBOUR": (-0.2, 46.2, []),
        "CORNER": (0.1, 46.6, [12, 13]),
        "LATER": (0.6, 46.6, [14]),
        "OUTVOTED": (-0.6, 46.1, [11]),
        "WET 1": (-0.6, 46.1, []),
        "WET 2": (-0.6, 46.1, []),
        "TOO OFTEN LOW": (5.0, 46.1, [0, 12, 24]),
    }
    entries = [
        entry(code, lon=lon, lat=lat)
        for code, (lon, lat, _) in positions_and_dry_months.items()
    ]
    flows = {
        code: [0.0 if month in dry_months else 5.0 for month in range(120)]
        for code, (_, _, dry_months) in positions_and_dry_months.items()
    }
    assert collect_sorted(
        track_regional_droughts(
            table(strained, GAUGE_STATIONS_SCHEMA, entries),
            make_year_rows(strained, flows),
        )
    ) == [
        (date(1990, 12, 15), -1, 92, date(1991, 2, 15), 4, 2, date(1991, 1, 15), 2),
        (date(1991, 3, 15), 1, 93, date(1991, 3, 15), 1, 1, date(1991, 3, 15), 1),
    ]
