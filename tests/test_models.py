"""Tests for the learned models, using NumPy references, held-out values and injected faults."""

import numpy as np
import pandas as pd
import pytest

from gaugeflow.models import (
    forecast,
    gap_filling,
    homogenization,
    modes,
    regimes,
    ungauged,
)
from gaugeflow.plans import models
from gaugeflow.plans.inputs import Inputs
from gaugeflow.plans.shared_sql import READINGS_CTES
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA
from tests.builders import (
    entry,
    month,
    generate_river_flows,
    table,
    collect_sorted,
    make_year_rows,
)
from tests.tables import assert_same_table, run_sql

KEY = ["station_id", "obs_date"]


@pytest.fixture(scope="module")
def values(data_dir) -> pd.DataFrame:
    statement = f"""
        WITH {READINGS_CTES}
        SELECT *, month(obs_date) AS season, ln(1 + discharge) AS log FROM monthly WHERE discharge >= 0"""
    return run_sql(data_dir, statement).to_pandas()


def compute_monthly_normals(train_df: pd.DataFrame, min_values: int) -> pd.Series:
    """Return the mean log discharge per calendar month for stations with at least `min_values` in every month."""
    monthly_groups = train_df.groupby(["station_id", "season"])["log"]
    has_min_values = (
        monthly_groups.size().unstack(fill_value=0).min(axis=1) >= min_values
    )
    return (
        monthly_groups.mean().loc[has_min_values.index[has_min_values]].rename("normal")
    )


def compute_mae_ratio(
    result: pd.DataFrame, prediction_col: str, test_df: pd.DataFrame
) -> float:
    """Validate the result rows and return the model's log-scale MAE divided by that of the monthly normals."""
    scored = result.dropna(subset="observed").merge(
        test_df, on=KEY, how="outer", validate="1:1"
    )
    assert (scored.observed == scored.discharge).all()
    assert (
        np.isfinite(result[prediction_col]).all()
        and (result[prediction_col] >= 0).all()
    )
    return (np.log1p(scored[prediction_col]) - scored.log).abs().mean() / (
        scored.normal - scored.log
    ).abs().mean()


def test_gap_filling_outperforms_normals_on_held_out_values(spark, data_dir, values):
    is_held_out = (values.time_index + values.station_id.str[-1].map(ord)) % 10 == 0
    normals = compute_monthly_normals(values[~is_held_out], 3)
    result = models.fill_series_gaps(spark, data_dir).toArrow().to_pandas()
    assert (
        compute_mae_ratio(
            result,
            "estimate",
            values[is_held_out].join(normals, ["station_id", "season"], "inner"),
        )
        < 0.8
    )
    spans = (
        values.groupby("station_id")
        .time_index.agg(["min", "max", "size"])
        .loc[normals.index.unique(0)]
    )
    assert (
        result.observed.isna().sum()
        == (spans["max"] - spans["min"] + 1 - spans["size"]).sum()
    )


def test_gap_filling_does_not_leak_held_out_values_and_preserves_observations(spark):
    def run_gap_filling(held_out_scale: float):
        flows = {
            f"S{n}": row.tolist() for n, row in enumerate(generate_river_flows(3, 8))
        } | {"SHORT": [1.0, None, 2.0]}
        for name in ("S0", "S1", "S2"):
            for offset in range(96):
                if (12 * (1990 - 1807) + offset + ord(name[-1])) % 10 == 0:
                    flows[name][offset] *= held_out_scale
        flows["S0"][40:42] = None, -1.0
        years = make_year_rows(spark, flows)
        return years, gap_filling.fill_series_gaps(years)[1]

    (years, estimates), (_, perturbed) = run_gap_filling(1), run_gap_filling(1000)
    assert collect_sorted(estimates, *KEY, "estimate") == collect_sorted(
        perturbed, *KEY, "estimate"
    )
    filled = gap_filling.build_filled_series(years, estimates)
    assert collect_sorted(filled.where("is_estimate"), *KEY) == [
        ("S0", month(1990, 40)),
        ("S0", month(1990, 41)),
    ]
    assert filled.count() == 3 * 96 + 2


def test_forecast_outperforms_normals_in_backtest(spark, data_dir, values):
    in_test_period = values.time_index >= 12 * (2016 - 1807)
    test_df = values[in_test_period].join(
        compute_monthly_normals(values[~in_test_period], 5),
        ["station_id", "season"],
        "inner",
    )
    result = models.forecast_discharge(spark, data_dir).toArrow().to_pandas()
    assert compute_mae_ratio(result, "forecast", test_df) < 0.9
    future_df = result[result.observed.isna()]
    assert sorted(future_df.station_id) == sorted(set(test_df.station_id)) and set(
        future_df.obs_date
    ) == {month(2021, 0)}


def test_forecast_does_not_leak_current_or_future_months(spark):
    def run_forecast(scale_from_2018: float) -> list[tuple]:
        flows = generate_river_flows(2, 11) * np.where(
            np.arange(132) >= 96, scale_from_2018, 1
        )
        result = forecast.forecast_discharge(
            make_year_rows(spark, {"A": flows[0], "B": flows[1]}, 2010)
        ).forecasts
        return collect_sorted(result, "obs_date", "station_id", "forecast")

    baseline = run_forecast(1)
    perturbed = run_forecast(3)
    n_rows_through_jan_2018 = 2 * 25
    assert baseline[:n_rows_through_jan_2018] == perturbed[:n_rows_through_jan_2018]
    assert baseline[n_rows_through_jan_2018] != perturbed[n_rows_through_jan_2018]


def test_regime_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, data_dir, values
):
    result = (
        models.cluster_flow_regimes(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("station_id")
    )
    medians = (
        values.groupby(["station_id", "season"])
        .discharge.median()
        .loc[compute_monthly_normals(values, 5).index]
        .unstack()
    )
    medians = medians[medians.sum(axis=1) > 0]
    profiles = np.stack(result.profile)
    labels = result.cluster_id.to_numpy()
    np.testing.assert_allclose(profiles, medians.div(medians.sum(axis=1), axis=0))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    repartitioned_result = regimes.cluster_flow_regimes(
        Inputs(spark, data_dir).years.repartition(7, "obs_year")
    )
    assert collect_sorted(repartitioned_result, "station_id", "cluster_id") == list(
        zip(result.station_id, labels)
    )


def test_four_imbalanced_profiles_yield_four_regimes(spark):
    peak_months = {f"S{n}": peak for n, peak in enumerate([0] * 40 + [3, 6, 9])}
    flows = {
        name: [9.0 if offset % 12 == peak else 1.0 for offset in range(60)]
        for name, peak in peak_months.items()
    }
    result = regimes.cluster_flow_regimes(
        make_year_rows(spark, flows | {"dry": [0.0] * 60, "short": [1.0] * 59})
    )
    assert dict(collect_sorted(result, "station_id", "cluster_id")) == {
        name: peak // 3 for name, peak in peak_months.items()
    }


def test_modes_match_svd_of_full_matrix(spark, data_dir, values):
    long_records = values[values.groupby("station_id").log.transform("size") >= 120]
    anomalies = long_records.log - long_records.groupby(
        ["station_id", "season"]
    ).log.transform("mean")
    matrix = np.zeros((long_records.station_id.nunique(), 2568))
    matrix[long_records.station_id.factorize()[0], long_records.time_index] = anomalies
    _, variance_ratios, patterns = map(
        np.array, zip(*collect_sorted(models.dominant_flow_modes(spark, data_dir)))
    )
    np.testing.assert_allclose(patterns @ patterns.T, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        variance_ratios, ((matrix @ patterns.T) ** 2).sum(axis=0) / (matrix**2).sum()
    )
    np.testing.assert_allclose(
        variance_ratios,
        np.linalg.svd(matrix, compute_uv=False)[:3] ** 2 / (matrix**2).sum(),
        rtol=1e-3,
    )


def test_constant_series_has_no_modes_and_single_series_has_one(spark):
    assert modes.dominant_flow_modes(
        make_year_rows(spark, {"flat": [0.3] * 156})
    ).isEmpty()
    single_series_modes = modes.dominant_flow_modes(
        make_year_rows(spark, {"lone": generate_river_flows(1, 10)[0]})
    )
    assert [
        ratio
        for _, ratio in collect_sorted(
            single_series_modes, "mode_no", "explained_share"
        )
    ] == pytest.approx([1, 0, 0])


def test_ungauged_model_is_underdetermined_when_altitude_is_constant(spark):
    entries = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [entry(f"S{n}", area=10.0**n, altitude=0.1) for n in range(4)],
    )
    years = make_year_rows(spark, {f"S{n}": [n + 1.0] * 60 for n in range(3)})
    model, estimates = ungauged.estimate_ungauged_flow(entries, years)
    assert not model.is_unique
    assert (
        collect_sorted(estimates, "in_training", "estimated_median")
        == [(False, None)] + [(True, None)] * 3
    )


def test_homogenization_corrects_injected_breaks_and_preserves_climate_shift(spark):
    true_flows = generate_river_flows(12, 30)
    true_flows[:, 12 * 15 :] *= 1.5
    faulty_flows = true_flows.copy()
    faulty_flows[0, : 12 * 10] *= 2
    faulty_flows[1, 12 * 8 : 12 * 20] *= 0.6
    names = [f"S{n:02}" for n in range(12)]
    entries = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [entry(name, x=6e5 + 1000 * n) for n, name in enumerate(names[:-1])],
    )
    years = make_year_rows(spark, dict(zip(names, faulty_flows)))
    comparisons = homogenization.compare_with_neighbours(entries, years).cache()
    breaks = homogenization.detect_breaks(comparisons)
    assert collect_sorted(breaks, "station_id", "break_year") == [
        ("S00", 2000),
        ("S01", 1998),
        ("S01", 2010),
    ]
    homogenized = homogenization.homogenize_series(years, comparisons, breaks)
    corrected = [row[2] for row in collect_sorted(homogenized, *KEY, "homogenized")]
    np.testing.assert_allclose(
        np.reshape(corrected, true_flows.shape), true_flows, rtol=0.05
    )


def test_unit_errors_are_fully_corrected_when_nearest_stations_do_not_overlap_in_time(
    spark,
):
    true_flows = generate_river_flows(10, 30)
    faulty_flows = true_flows.copy()
    faulty_flows[0, 12 * 10 : 12 * 15] *= 10
    faulty_flows[1, 12 * 18 : 12 * 23] *= 1000
    names = [f"S{n}" for n in range(10)]
    closed_names = [f"CLOSED{n}" for n in range(20)]
    entries = [entry(name, x=6e5 + 5000 * n) for n, name in enumerate(names[:-1])]
    entries += [
        entry(name, x=6e5 + 10 * n) for n, name in enumerate([*closed_names, "ALONE"])
    ]
    years = make_year_rows(spark, dict(zip(names, faulty_flows))).union(
        make_year_rows(spark, {"ALONE": true_flows[0]}, 1900)
    )
    years = years.union(
        make_year_rows(
            spark, dict(zip(closed_names, generate_river_flows(20, 10, seed=1))), 1850
        )
    )
    comparisons = homogenization.compare_with_neighbours(
        table(spark, GAUGE_STATIONS_SCHEMA, entries), years
    ).cache()
    homogenized = homogenization.homogenize_series(
        years, comparisons, homogenization.detect_breaks(comparisons)
    )
    corrected = [
        row[2]
        for row in collect_sorted(
            homogenized.where("station_id IN ('S0', 'S1')"), *KEY, "homogenized"
        )
    ]
    np.testing.assert_allclose(
        np.reshape(corrected, (2, -1)), true_flows[:2], rtol=0.05
    )
    status = dict(collect_sorted(homogenized.select("station_id", "status").distinct()))
    assert [status[name] for name in ("S0", "S5", "S9", "ALONE")] == [
        "corrected",
        "clean",
        "unchecked",
        "unchecked",
    ]


def test_homogenization_preserves_input_readings_and_scales_only_corrected_stations(
    spark, data_dir
):
    result = models.homogenize_series(spark, data_dir).toArrow()
    input_readings = run_sql(
        data_dir,
        f"WITH {READINGS_CTES} SELECT station_id, obs_date, discharge FROM monthly",
    )
    assert_same_table(result.select(input_readings.column_names), input_readings)
    factor_counts = result.to_pandas().groupby("status").factor.nunique()
    assert (
        factor_counts["corrected"]
        > 1
        == factor_counts["clean"]
        == factor_counts["unchecked"]
    )
