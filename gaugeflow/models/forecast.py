"""One-month-ahead discharge forecasts for each station."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Calendar
from gaugeflow.execution import materialize
from gaugeflow.functions.arrays import array_drop_first
from gaugeflow.models import anomalies
from gaugeflow.models.linear import LinearModel, fit_least_squares


@dataclass(frozen=True)
class Forecast:
    """The fitted network-wide `model`, the per-station `normals` and the resulting `forecasts`."""

    model: LinearModel
    normals: DataFrame
    forecasts: DataFrame


def forecast_discharge(
    years: DataFrame,
    first_test_year: int = 2016,
    min_values: int = 5,
    calendar: Calendar = DEFAULT_CONFIG.calendar,
) -> Forecast:
    """Fit an autoregressive anomaly model on the years before `first_test_year`, and backtest on the rest.

    Each test observation is forecast from the preceding months only. Stations with test data also get a
    forecast for the first month after the calendar ends. A station needs at least `min_values` training
    values for every month of the year.
    """
    first_test_month = 12 * first_test_year
    next_month = calendar.first_month + calendar.n_months
    series_df = anomalies.non_negative_series(years)
    anomalies_df = anomalies.with_anomalies(
        series_df, training=lambda month_no: month_no < first_test_month
    )
    test_offset = first_test_month - F.col("first_month")
    stations_df = materialize(
        anomalies_df.filter(F.col("fewest_values") >= max(min_values, 1)).withColumns(
            {
                "anomalies": F.transform("anomalies", anomalies.bounded),
                "is_tested": F.array_max(
                    array_drop_first(F.col("series"), test_offset)
                ).isNotNull(),
            }
        )
    )
    features = {
        "last_month": anomalies.decayed_nearest_anomaly(-1),
        "second_last_month": anomalies.mean_anomaly([-2]),
        "rest_of_year": anomalies.mean_anomaly(list(range(-12, -2))),
    }
    history_df = anomalies.explode_month_range(
        stations_df, F.lit(0), F.least(test_offset, F.size("series")) - 1
    )
    training_df = history_df.withColumns(
        features | {"anomaly": anomalies.anomaly_at(0)}
    ).filter("anomaly IS NOT NULL")
    model = fit_least_squares(training_df, list(features), "anomaly")
    forecast = anomalies.anomaly_to_discharge(model.predict()).alias("forecast")
    forecasts_df = (
        anomalies.explode_month_range(
            stations_df.filter("is_tested"),
            test_offset,
            next_month - F.col("first_month"),
        )
        .filter(F.col("observed").isNotNull() | (F.col("month_no") == next_month))
        .withColumns(features)
        .select("station_id", "obs_date", "observed", forecast)
    )
    return Forecast(model, stations_df.select("station_id", "normals"), forecasts_df)
