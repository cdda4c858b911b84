"""Tests for time series statistics and quality checks, using hand-computed expected values."""

import math
from datetime import date

from pytest import approx

from gaugeflow import Calendar
from gaugeflow.jobs import models
from gaugeflow.operators import hydrology, log_checks, runoff, series_checks
from gaugeflow.operators.regions import prepare_regions
from gaugeflow.operators.series import reindex_monthly, time_axis_coverage
from gaugeflow.schemas import (
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    REGION_VERTICES_SCHEMA,
)
from tests.builders import (
    entry,
    month,
    make_reading,
    make_rectangle,
    series,
    store,
    table,
    collect_sorted,
    make_year_rows,
)

SECONDS_PER_DAY = 86_400


def repeat_for_each_month(*means: float | None) -> list:
    return [mean for mean in means for _ in range(12)]


def test_annual_discharge_requires_complete_year_for_volume_and_reports_first_peak(
    spark,
):
    years_df = make_year_rows(
        spark, {"S": [2.0] * 12 + [1.0, 4.0, None, 4.0]}, first_year=2000
    )
    assert collect_sorted(hydrology.annual_discharge(years_df)) == [
        ("S", 2000, 12, 2, 2, 2, 1, 2 * 366 * SECONDS_PER_DAY),
        ("S", 2001, 3, 3, 1, 4, 2, None),
    ]


def test_seasonal_regime_normalizes_by_mean_of_all_twelve_months(spark):
    years_df = make_year_rows(spark, {"S": [12.0] + [1.0] * 11 + [14.0], "PART": [3.0]})
    assert collect_sorted(
        hydrology.seasonal_regime(years_df).filter("month_of_year <= 2")
    ) == [
        ("PART", 1, 1, 3, None, None),
        ("S", 1, 2, 13, approx(math.sqrt(2)), 6.5),
        ("S", 2, 1, 1, None, 0.5),
    ]


def test_flow_duration_curve_ranks_descending_and_requires_twelve_values(spark):
    years_df = make_year_rows(
        spark, {"S": [float(value) for value in range(1, 13)], "SHORT": [1.0] * 11}
    )
    curve = collect_sorted(
        hydrology.flow_duration_curves(years_df), "exceed_pct", "discharge"
    )
    assert curve == [(5, 12), (10, 11), (25, 10), (50, 7), (75, 4), (90, 2), (95, 1)]


def test_anomalies_use_seasonal_normal_and_rolling_mean_requires_twelve_consecutive_months(
    spark,
):
    anomalies_df = hydrology.monthly_anomalies(
        make_year_rows(spark, {"S": [1.0] * 12 + [7.0, None, 1.0]})
    )
    recent_df = anomalies_df.filter("obs_date > '1990-11-01'")
    assert collect_sorted(
        recent_df, "obs_date", "normal", "pct_of_normal", "dry_rank", "mean_12"
    ) == [
        (date(1990, 11, 15), 1, 100, 1, None),
        (date(1990, 12, 15), 1, 100, 1, 1),
        (date(1991, 1, 15), 4, 175, 2, 1.5),
        (date(1991, 3, 15), 1, 100, 1, None),
    ]


def test_low_flow_spell_has_inclusive_threshold_and_ends_at_gap(spark):
    years_df = make_year_rows(
        spark, {"S": [1.0, 3.0, None, 2.0] + [9.0] * 12, "SHORT": [1.0] * 14}
    )
    assert collect_sorted(hydrology.low_flow_spells(years_df, min_values=15)) == [
        ("S", month(1990, 0), month(1990, 1), 2, 3, 1, 2 * 31 * SECONDS_PER_DAY),
        ("S", month(1990, 3), month(1990, 3), 1, 3, 2, 30 * SECONDS_PER_DAY),
    ]


def test_sens_slope_is_median_of_pairwise_slopes_over_calendar_years(spark):
    # The six pairwise slopes are 2, 1/3, 2, -1/2, 2 and 7.
    trends_df = hydrology.discharge_trends(
        make_year_rows(spark, {"S": repeat_for_each_month(1.0, 3.0, None, 2.0, 9.0)}),
        min_years=4,
    )
    assert collect_sorted(trends_df) == [("S", 4, 1990, 1994, 5 - 1, 2)]


def test_pettitt_statistic_counts_pairs_across_change_point(spark):
    years_df = make_year_rows(
        spark,
        {
            "S": repeat_for_each_month(*[1.0] * 4, *[5.0] * 6),
            "SHORT": repeat_for_each_month(*[1.0] * 9),
        },
    )
    p_value = approx(2 * math.exp(-6 * 24**2 / 1100))
    assert collect_sorted(series_checks.detect_level_shifts(years_df)) == [
        ("S", 10, 1993, 4 * 6, p_value, 1, 5)
    ]


def test_spike_must_strictly_exceed_eight_times_lower_median(spark):
    def make_january_series(*values: float) -> list:
        return [
            monthly_value for value in values for monthly_value in [value] + [None] * 11
        ]

    years_df = make_year_rows(
        spark,
        {
            "S": make_january_series(1.0, 1.0, 2.0, 3.0, 16.0, 17.0),
            "FEW": make_january_series(1.0, 1.0, 1.0, 99.0),
        },
    )
    assert collect_sorted(series_checks.discharge_spikes(years_df)) == [
        ("S", date(1995, 1, 15), 17, 2, 8.5)
    ]


def test_stuck_runs_require_four_consecutive_equal_nonzero_months_and_gaps_are_interior(
    spark,
):
    years_df = make_year_rows(
        spark, {"S": [None] + [0.0] * 4 + [2.0] * 3 + [None] * 2 + [2.0] * 4 + [None]}
    )
    assert collect_sorted(series_checks.stuck_gauge_runs(years_df)) == [
        ("S", month(1990, 10), month(1990, 13), 4, 2)
    ]
    assert collect_sorted(series_checks.series_gaps(years_df)) == [
        ("S", month(1990, 8), month(1990, 9), 2)
    ]


def test_revisions_report_changes_from_previous_reading(spark):
    values = [1.0, 1.0, 2.0, math.nan, None, 1.0]
    log = [
        make_reading("S", month(1990, 0), value, reading_id=reading_id)
        for reading_id, value in enumerate(values)
    ]
    revisions_df = log_checks.reading_revisions(
        table(spark, GAUGE_READINGS_SCHEMA, log * 2)
    )
    assert collect_sorted(
        revisions_df,
        "reading_id",
        "previous_id",
        "old_discharge",
        "new_discharge",
        "change_kind",
    ) == [
        (2, 1, 1, 2, "revised"),
        (3, 2, 2, None, "blanked"),
        (5, 4, None, 1, "filled"),
    ]


def test_regional_runoff_is_area_weighted_and_gridded_runoff_is_median(spark):
    stations_df = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [entry("A", area=200.0, lon=-0.1), entry("B", area=800.0, lon=-0.5)],
    )
    years_df = make_year_rows(spark, {"A": [2.0, 6.0], "B": [4.0]})
    regions = prepare_regions(
        table(spark, REGION_VERTICES_SCHEMA, make_rectangle(0, -4, 40, 4, 50))
    )
    assert collect_sorted(runoff.regional_runoff(stations_df, years_df, regions)) == [
        (6, 19, 1990, 2, 3, 1000 * 12 / 1200)
    ]
    assert collect_sorted(runoff.gridded_runoff(stations_df, years_df)) == [
        (-1, 93, month(1990, 0), 2, (10 + 5) / 2),
        (-1, 93, month(1990, 1), 1, 30),
    ]


def test_monthly_reindexing_and_time_axis_coverage_account_for_gaps(spark):
    calendar = Calendar(1990, 1990)
    years_df = make_year_rows(spark, {"A": [None, 1.0, None, 2.0], "B": [3.0, 4.0]})
    station_ids_df = table(
        spark, GAUGE_STATIONS_SCHEMA, [entry("A"), entry("SILENT")]
    ).select("station_id")
    reindexed_rows = collect_sorted(
        reindex_monthly(station_ids_df, years_df, calendar),
        "station_id",
        "time_index",
        "discharge",
    )
    assert [row[2] for row in reindexed_rows] == [None, 1, None, 2] + [None] * 20
    assert collect_sorted(
        time_axis_coverage(years_df, calendar), "time_seconds", "n_reporting", "n_open"
    )[:5] == [
        (0, 1, 1),
        (31 * SECONDS_PER_DAY, 2, 2),
        (59 * SECONDS_PER_DAY, 0, 1),
        (90 * SECONDS_PER_DAY, 1, 1),
        (120 * SECONDS_PER_DAY, 0, 0),
    ]


def test_ungauged_flow_model_recovers_known_coefficients(spark, tmp_path):
    catchments = {
        "A": (100.0, 0.0),
        "B": (400.0, 500.0),
        "C": (900.0, 100.0),
        "D": (1600.0, 900.0),
    }
    stations = [
        entry(station_id, area=area, altitude=altitude)
        for station_id, (area, altitude) in catchments.items()
    ]
    flows = {
        station_id: math.exp(-2 + 0.001 * altitude) * area**0.5
        for station_id, (area, altitude) in catchments.items()
    }
    log = [
        row
        for station_id, flow in flows.items()
        for row in series(station_id, [flow] * 60)
    ]
    input_paths = store(tmp_path / "stations", GAUGE_STATIONS_SCHEMA, stations), store(
        tmp_path / "log", GAUGE_READINGS_SCHEMA, log
    )
    model_df = models.estimate_ungauged_flow(
        spark, *input_paths, str(tmp_path / "out")
    ).read("model")
    assert collect_sorted(model_df) == [
        ("altitude", approx(0.001), 4),
        ("intercept", approx(-2), 4),
        ("log_area", approx(0.5), 4),
    ]
