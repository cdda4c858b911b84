"""Jobs that train a model on the current readings and publish it together with its results."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.execution import materialize, materialize_joined
from gaugeflow.models import forecast, gap_filling, homogenization, ungauged
from gaugeflow.models.homogenization import BreakRule
from gaugeflow.operators.readings import filter_calendar_years, get_current_years
from gaugeflow.schemas import GAUGE_READINGS_SCHEMA, GAUGE_STATIONS_SCHEMA
from gaugeflow.sources.releases import Release, publish, publishing
from gaugeflow.sources.tables import read_table


def _read_years(spark: SparkSession, readings_path: str) -> DataFrame:
    return filter_calendar_years(
        get_current_years(read_table(spark, readings_path, GAUGE_READINGS_SCHEMA))
    )


def estimate_ungauged_flow(
    spark: SparkSession, stations_path: str, readings_path: str, folder: str
) -> Release:
    """Fit a model that predicts typical discharge from drainage area and altitude.

    Publishes `model` and `estimates`.
    """
    entries = read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    model, estimates = ungauged.estimate_ungauged_flow(
        entries, _read_years(spark, readings_path)
    )
    return publish(spark, folder, model=model.as_table(spark), estimates=estimates)


def fill_series_gaps(spark: SparkSession, readings_path: str, folder: str) -> Release:
    """Impute the missing months within each station's period of record.

    Publishes `model`, `estimates` and the `filled` series.
    """
    years = materialize(_read_years(spark, readings_path))
    model, estimates = gap_filling.fill_series_gaps(years)
    with publishing(spark, folder) as release:
        release.write_all(model=model.as_table(spark), estimates=estimates)
        release.write(
            "filled", gap_filling.build_filled_series(years, release.read("estimates"))
        )
    return release


def forecast_discharge(
    spark: SparkSession, readings_path: str, folder: str, first_test_year: int = 2016
) -> Release:
    """Forecast discharge one month ahead, with a backtest.

    Publishes `model`, per-station `normals` and `forecasts`.
    """
    result = forecast.forecast_discharge(
        _read_years(spark, readings_path), first_test_year
    )
    model = result.model.as_table(spark)
    return publish(
        spark, folder, model=model, normals=result.normals, forecasts=result.forecasts
    )


def homogenize_series(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    folder: str,
    rule: BreakRule = BreakRule(),
) -> Release:
    """Correct each series for breakpoints that do not appear at neighbouring stations.

    Publishes the detected `breaks` and the corrected `series`.
    """
    entries = read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    years = materialize(_read_years(spark, readings_path))
    comparisons = materialize_joined(
        homogenization.compare_with_neighbours(entries, years, rule)
    )
    with publishing(spark, folder) as release:
        breaks = release.write(
            "breaks", homogenization.detect_breaks(comparisons, rule)
        )
        release.write(
            "series", homogenization.homogenize_series(years, comparisons, breaks, rule)
        )
    return release
