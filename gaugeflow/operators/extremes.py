"""Flow return levels and regional drought tracking. Both operators take the output of `filter_calendar_years`."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import materialize_joined
from gaugeflow.functions.dates import month_number_to_date
from gaugeflow.operators.catalog import get_first_entries
from gaugeflow.operators.series import explode_seasonal_values, build_station_series
from gaugeflow.relational.graphs import connected_components
from gaugeflow.relational.skew import lookup_join

# A node id packs (month_no, cell_x, cell_y) into a long that sorts like the tuple. Adding a step moves along one axis.
_CELL_BITS = 20
_STEP_Y = 1
_STEP_X = 1 << _CELL_BITS
_STEP_MONTH = 1 << 2 * _CELL_BITS
_CELL_OFFSET = 1 << _CELL_BITS - 1


def _normal_quantile(probability: Column) -> Column:
    """Compute the standard normal quantile using the inverse error function bundled with Spark."""
    erf_inv = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfInv"),
        2 * probability - 1,
    )
    return math.sqrt(2) * erf_inv.cast("double")


def flow_return_levels(
    years: DataFrame,
    return_years: tuple[int, ...] = (2, 5, 10, 20, 50),
    min_years: int = 10,
) -> DataFrame:
    """Estimate each station's low and high monthly flow for each return period in `return_years`.

    Only years with twelve non-negative values are used. Annual minima are modelled as zero-inflated log-normal,
    using the observed share of zeros. Annual maxima follow a Gumbel distribution fitted by the method of moments.
    """
    complete_years = years.filter("forall(discharges, discharge -> discharge >= 0)")
    station_stats = complete_years.groupBy("station_id").agg(
        F.count("*").cast("int").alias("n_years"),
        F.count_if(F.array_min("discharges") == 0).alias("n_dry"),
        F.avg(F.ln(F.array_min("discharges"))).alias("low_mean"),
        F.stddev_samp(F.ln(F.array_min("discharges"))).alias("low_sd"),
        F.avg(F.array_max("discharges")).alias("high_mean"),
        F.stddev_samp(F.array_max("discharges")).alias("high_sd"),
    )
    period = F.col("return_years")
    n_years = F.col("n_years")
    n_dry = F.col("n_dry")
    conditional_probability = (n_years - period * n_dry) / (period * (n_years - n_dry))
    low_flow = F.exp(
        F.col("low_mean") + F.col("low_sd") * _normal_quantile(conditional_probability)
    )
    frequency_factor = (
        -math.sqrt(6) / math.pi * (F.ln(-F.ln(1 - 1 / period)) + np.euler_gamma)
    )
    return (
        station_stats.filter(n_years >= min_years)
        .withColumn("return_years", F.explode(F.lit(list(return_years))))
        .select(
            "station_id",
            period,
            n_years,
            F.when(period * n_dry >= n_years, 0.0)
            .otherwise(low_flow)
            .alias("low_flow"),
            (F.col("high_mean") + F.col("high_sd") * frequency_factor).alias(
                "high_flow"
            ),
        )
    )


def _flag_dry_values(
    eligible: DataFrame,
    years: DataFrame,
    cells_per_degree: int,
    dry_percent: int,
    min_values: int,
) -> DataFrame:
    """Return one row per value with its `station_id`, its (month, cell) `node` id and a seasonal `is_dry` flag."""
    cell_x, cell_y = (
        F.floor(cells_per_degree * F.col(col_name)) + _CELL_OFFSET
        for col_name in ("lon", "lat")
    )
    cell = (cell_x * _STEP_X + cell_y * _STEP_Y).alias("cell")
    stations = (
        get_first_entries(eligible, "lon", "lat").dropna().select("station_id", cell)
    )
    n_values = F.size("season")
    dry_threshold = F.get("season", F.floor(dry_percent * n_values / 100).cast("int"))
    series_with_cells = (
        build_station_series(years).hint("merge").join(stations, "station_id")
    )
    values = explode_seasonal_values(
        series_with_cells, dry_below=F.coalesce(dry_threshold, F.lit(math.inf))
    )
    return values.filter(n_values >= min_values).select(
        "station_id",
        (F.col("month_no") * _STEP_MONTH + F.col("cell")).alias("node"),
        (F.col("discharge") < F.col("dry_below")).alias("is_dry"),
    )


def track_regional_droughts(
    eligible: DataFrame,
    years: DataFrame,
    cells_per_degree: int = 2,
    dry_percent: int = 20,
    min_values: int = 10,
) -> DataFrame:
    """Return one row per drought event, a connected component of dry grid cells in space and time.

    Dry cells are connected if they share a side or corner, or if the same cell is dry in consecutive months.
    A value is dry if it is in the lowest `dry_percent` for its station and season, and a cell is dry if at least half
    of its values are. An event is identified by its first month and that month's westernmost, then southernmost, cell.
    """
    values = materialize_joined(
        _flag_dry_values(eligible, years, cells_per_degree, dry_percent, min_values)
    )
    cells = values.groupBy("node").agg(
        (2 * F.count_if("is_dry") >= F.count("*")).alias("is_dry")
    )
    dry_nodes = materialize_joined(cells.filter("is_dry").select("node"))
    forward_steps = F.lit(
        [_STEP_Y, _STEP_X - _STEP_Y, _STEP_X, _STEP_X + _STEP_Y, _STEP_MONTH]
    )
    neighbours = dry_nodes.withColumn("step", F.explode(forward_steps)).selectExpr(
        "node", "node + step AS other"
    )
    edges = materialize_joined(neighbours.join(dry_nodes.toDF("other"), "other"))
    # Sort the edges chronologically so that most events fall within a single partition.
    components = connected_components(edges.orderBy("node"))
    event_nodes = materialize_joined(
        dry_nodes.join(components, "node", "left").selectExpr(
            "node", "nvl(component, node) event"
        )
    )

    monthly_counts = event_nodes.groupBy(
        "event", F.expr(f"int(node div {_STEP_MONTH}) AS month_no")
    ).count()
    event_stats = monthly_counts.groupBy("event").agg(
        month_number_to_date(F.min("month_no")).alias("start_date"),
        month_number_to_date(F.max("month_no")).alias("end_date"),
        F.sum("count").alias("n_cell_months"),
        month_number_to_date(
            F.min_by("month_no", F.struct(-F.col("count"), "month_no"))
        ).alias("peak_date"),
        F.max("count").cast("int").alias("peak_cells"),
    )
    event_values = lookup_join(
        values.filter("is_dry"), event_nodes, ["node"], at_most=event_nodes.count()
    )
    station_counts = event_values.groupBy("event").agg(
        F.count_distinct("station_id").alias("n_stations")
    )
    return event_stats.join(station_counts, "event").selectExpr(
        "start_date",
        f"int(event % {_STEP_MONTH} div {_STEP_X} - {_CELL_OFFSET}) AS cell_x",
        f"int(event % {_STEP_X} - {_CELL_OFFSET}) AS cell_y",
        "end_date",
        "n_cell_months",
        "n_stations",
        "peak_date",
        "peak_cells",
    )
