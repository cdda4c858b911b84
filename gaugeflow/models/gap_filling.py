"""Imputation of missing months within each station's period of record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DEFAULT_CONFIG, Calendar
from gaugeflow.execution import materialize
from gaugeflow.models import anomalies
from gaugeflow.models.linear import LinearModel, fit_least_squares
from gaugeflow.operators.series import explode_monthly_values

# Shrink the network mean anomaly towards zero, as if this many extra stations had reported a zero anomaly.
_SHRINKAGE_STATIONS = 3


def _aggregate_network_anomalies(months: DataFrame) -> DataFrame:
    """Compute the monthly sum and count of all stations' anomalies, and their mean over the two adjacent months."""
    anomaly = anomalies.anomaly_at(0)
    totals_df = months.groupBy("month_no").agg(
        F.sum(anomaly).alias("total"), F.count(anomaly).alias("n")
    )
    adjacent_mean_sql = (
        f"sum(total * abs(shift)) / (sum(n * abs(shift)) + {2 * _SHRINKAGE_STATIONS})"
    )
    return (
        totals_df.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy((F.col("month_no") + F.col("shift")).alias("month_no"))
        .agg(
            F.expr("sum(total) FILTER (WHERE shift = 0)").alias("network_total"),
            F.expr("sum(n) FILTER (WHERE shift = 0)").alias("network_count"),
            F.expr(adjacent_mean_sql).alias("network_around"),
        )
        .fillna(0)
    )


def fill_series_gaps(
    years: DataFrame,
    hold_out_every: int | None = 10,
    min_values: int = 3,
    calendar: Calendar = DEFAULT_CONFIG.calendar,
) -> tuple[LinearModel, DataFrame]:
    """Impute gaps by regressing a month's anomaly on the station's nearby months and the rest of the network.

    One value in `hold_out_every`, staggered across stations, is held out from all model inputs to measure
    the error. A station needs at least `min_values` remaining values for every month of the year.
    Returns the model and an `estimate` for every gap and held-out month; held-out rows keep their `observed` value.
    """

    def is_held_out(month_no: Column) -> Column:
        if hold_out_every is None:
            return F.lit(False)
        station_offset = F.ascii(F.substring("station_id", -1, 1))
        return (month_no - calendar.first_month + station_offset) % hold_out_every == 0

    series_df = anomalies.non_negative_series(years)
    observed_offsets = F.transform(
        "series", lambda value, offset: F.when(value.isNotNull(), offset)
    )
    stations_df = materialize(
        anomalies.with_anomalies(
            series_df, visible=lambda month_no: ~is_held_out(month_no)
        ).withColumns(
            {
                "anomalies": F.transform("anomalies", anomalies.bounded),
                "first_offset": F.array_min(observed_offsets),
                "last_offset": F.array_max(observed_offsets),
            }
        )
    )
    months_df = anomalies.explode_month_range(
        stations_df, F.col("first_offset"), F.col("last_offset")
    )
    # Small enough to broadcast: at most one row per month of the calendar, plus one beyond each end.
    network_df = F.broadcast(materialize(_aggregate_network_anomalies(months_df)))
    station_anomaly = anomalies.anomaly_at(0)
    n_other_stations = F.col("network_count") - station_anomaly.isNotNull().cast("int")
    features = {
        "before": anomalies.decayed_nearest_anomaly(-1),
        "after": anomalies.decayed_nearest_anomaly(1),
        "further_out": anomalies.mean_anomaly([-3, -2, 2, 3]),
        "network": (F.col("network_total") - F.coalesce(station_anomaly, F.lit(0.0)))
        / (n_other_stations + _SHRINKAGE_STATIONS),
        "network_around": F.col("network_around"),
    }
    eligible_df = months_df.filter(F.col("fewest_values") >= min_values)
    features_df = eligible_df.join(network_df, "month_no").withColumns(
        features | {"anomaly": station_anomaly}
    )
    model = fit_least_squares(
        features_df.filter("anomaly IS NOT NULL"), list(features), "anomaly"
    )
    estimate = anomalies.anomaly_to_discharge(model.predict()).alias("estimate")
    return model, features_df.filter("anomaly IS NULL").select(
        "station_id", "obs_date", "observed", estimate
    )


def build_filled_series(years: DataFrame, estimates: DataFrame) -> DataFrame:
    """Union all non-negative observations, including held-out ones, with a flagged estimate for each gap."""
    observed_df = explode_monthly_values(years).filter("discharge >= 0")
    imputed_df = estimates.filter("observed IS NULL").selectExpr(
        "station_id", "obs_date", "estimate", "true"
    )
    return observed_df.selectExpr(
        "station_id", "obs_date", "discharge", "false AS is_estimate"
    ).union(imputed_df)
