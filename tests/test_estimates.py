"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import numpy as np

from gaugeflow.operators import copies
from gaugeflow.plans import (
    duplicates,
    duplicates_sql,
    hydrology,
    hydrology_sql,
    readings,
    readings_sql,
)
from tests.builders import collect_sorted, make_year_rows
from tests.tables import assert_same_table, run_sql


def test_approx_active_station_counts_are_within_five_percent(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, readings_sql.EXACT_ACTIVE_STATIONS).to_pylist()
    )
    estimated = collect_sorted(readings.approx_active_stations(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for approx_row, exact_row in zip(estimated, exact)
    )


def test_approx_basin_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = (
        run_sql(data_dir, hydrology_sql.BASIN_SPECIFIC_DISCHARGES)
        .to_pandas()
        .set_index("basin_code")
        .numbers
    )
    estimated = collect_sorted(hydrology.approx_basin_quantiles(spark, data_dir))
    expected_counts = sorted(
        (basin, pct, len(values))
        for basin, values in exact.items()
        for pct in (10, 50, 90)
    )
    assert [row[:3] for row in estimated] == expected_counts
    for basin, pct, _, estimate in estimated:
        assert 100 * np.mean(exact[basin] <= estimate) >= pct - 1
        assert 100 * np.mean(exact[basin] < estimate) <= pct + 1


def test_similarity_search_matches_all_pairs_comparison(spark, data_dir):
    expected = run_sql(data_dir, duplicates_sql.ALL_SIMILAR_SERIES)
    assert_same_table(
        duplicates.similar_series_search(spark, data_dir).toArrow(), expected
    )


def test_similarity_search_pairs_exact_duplicates_and_series_at_threshold(strained):
    base_flow = [float(n) for n in range(17)]
    flows = {f"copy {n}": base_flow for n in range(5)} | {
        "at threshold": [-0.0, *base_flow[1:14], 50.0, 51.0, 52.0],
        "below": [*base_flow[:13], 60.0, 61.0, 62.0, 63.0],
        "a month late": [None, *base_flow],
        "short": base_flow[:11],
    }
    expected = [("at threshold", f"copy {n}", 14, 0.7) for n in range(5)]
    expected += [
        (f"copy {a}", f"copy {b}", 17, 1) for a in range(5) for b in range(a + 1, 5)
    ]
    assert (
        collect_sorted(copies.similar_series_search(make_year_rows(strained, flows)))
        == expected
    )
