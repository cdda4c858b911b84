"""Estimation of a station's median discharge from catchment attributes alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize
from gaugeflow.functions.arrays import array_median
from gaugeflow.models.linear import LinearModel, fit_least_squares
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.hydrology import collect_sorted_values


def estimate_ungauged_flow(
    entries: DataFrame, years: DataFrame, min_values: int = 60
) -> tuple[LinearModel, DataFrame]:
    """Regress ln(median discharge) on ln(area) and altitude, and predict for every station that has both.

    The training set is the stations with at least `min_values` values and a positive median, weighted
    equally. If the fit has no unique solution, all estimates are null.
    """
    catchments_df = get_first_entries(entries, "area", "altitude").filter(
        "area > 0 AND altitude IS NOT NULL"
    )
    medians_df = collect_sorted_values(years).select(
        "station_id",
        F.size("ordered").alias("n_values"),
        array_median("ordered").alias("observed_median"),
    )
    is_training_station = (F.col("n_values") >= min_values) & (
        F.col("observed_median") > 0
    )
    stations_df = materialize(
        catchments_df.join(medians_df, "station_id", "left").withColumns(
            {
                "in_training": F.coalesce(is_training_station, F.lit(False)),
                "log_area": F.ln("area"),
            }
        )
    )
    training_df = stations_df.filter("in_training").withColumn(
        "log_median", F.ln("observed_median")
    )
    model = fit_least_squares(training_df, ["log_area", "altitude"], "log_median")
    estimate = F.when(F.lit(model.is_unique), F.exp(model.predict())).alias(
        "estimated_median"
    )
    return model, stations_df.select(
        "station_id", "in_training", "observed_median", estimate
    )
