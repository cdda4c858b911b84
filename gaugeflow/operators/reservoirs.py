"""Reservoir storage required to supply a constant draft, using the sequent peak method (Thomas and Burden, 1963).

The operator takes the output of `filter_calendar_years`. Each station's months are held in a single array whose size
is bounded by the calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions.arrays import array_sum, bind
from gaugeflow.functions.dates import month_number_to_date, seconds_in_month
from gaugeflow.operators.series import build_station_series

# Deficits within this relative tolerance of the maximum are treated as tied.
_TIE_TOLERANCE = 1e-9


def _next_deficit(deficit: Column, month: Column) -> Column:
    """Return the deficit after `month`. A missing flow resets it to zero because `greatest` ignores nulls."""
    return F.greatest(
        F.lit(0.0), deficit + (F.col("draft") - month["flow"]) * month["seconds"]
    )


def _max_deficit() -> Column:
    def accumulate(acc: Column, month: Column) -> Column:
        deficit = _next_deficit(acc["deficit"], month)
        return F.struct(
            deficit.alias("deficit"), F.greatest(deficit, acc["peak"]).alias("peak")
        )

    return F.aggregate(
        "months", F.expr("struct(0D AS deficit, 0D AS peak)"), accumulate
    )["peak"]


def _critical_period() -> Column:
    """Return the month numbers at which the critical deficit begins (`start`) and first reaches `storage_m3` (`end`)."""

    def accumulate(acc: Column, month: Column) -> Column:
        def build_next_state(deficit: Column) -> Column:
            start = F.when(acc["deficit"] > 0, acc["start"]).otherwise(acc["end"] + 1)
            return F.struct(
                deficit.alias("deficit"),
                start.alias("start"),
                (acc["end"] + 1).alias("end"),
            )

        has_peaked = acc["deficit"] >= F.col("storage_m3") * (1 - _TIE_TOLERANCE)
        return F.when(has_peaked, acc).otherwise(
            bind(_next_deficit(acc["deficit"], month), build_next_state)
        )

    initial_state = F.expr(
        "struct(0D AS deficit, first_month AS start, first_month - 1 AS end)"
    )
    return F.when(
        F.col("storage_m3") > 0, F.aggregate("months", initial_state, accumulate)
    )


def reservoir_storage_yield(
    years: DataFrame,
    draft_percents: tuple[int, ...] = (30, 50, 70, 90),
    min_values: int = 120,
) -> DataFrame:
    """Compute the maximum deficit in cubic metres and its critical period per station and draft (percent of mean flow).

    Negative values are treated as missing. The critical period is null if there is no deficit.
    """

    def build_month_struct(flow: Column, index: Column) -> Column:
        return F.struct(
            flow.alias("flow"),
            seconds_in_month(month_number_to_date(F.col("first_month") + index)).alias(
                "seconds"
            ),
        )

    cleaned_years = years.withColumn(
        "discharges", F.transform("discharges", lambda flow: F.when(flow >= 0, flow))
    )
    stations = build_station_series(cleaned_years).filter(
        F.col("n_values") >= min_values
    )
    mean = array_sum(F.array_compact("series")) / F.col("n_values")
    drafts = (
        with_columns_no_pushdown(
            stations, mean=mean, months=F.transform("series", build_month_struct)
        )
        .withColumn("draft_pct", F.explode(F.lit(list(draft_percents))))
        .withColumn("draft", F.col("mean") * F.col("draft_pct") / 100)
    )
    with_storage = with_columns_no_pushdown(drafts, storage_m3=_max_deficit())
    period_columns = (
        month_number_to_date(F.col(f"critical.{field}")).alias(f"critical_{field}")
        for field in ("start", "end")
    )
    with_period = with_columns_no_pushdown(with_storage, critical=_critical_period())
    return with_period.select(
        "station_id", "draft_pct", "n_values", "draft", "storage_m3", *period_columns
    )
