"""Merge the published datasets of several runs into one."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import (
    with_columns_no_pushdown,
    materialize_joined,
    write_with_metrics,
)
from gaugeflow.functions.arrays import count_leading_nulls, pad_with_nulls, trim_nulls
from gaugeflow.functions.dates import format_day, parse_day
from gaugeflow.jobs.dataset import STATION_COLUMNS, series_totals
from gaugeflow.operators import numbering, template
from gaugeflow.relational.rows import union_all
from gaugeflow.relational.skew import HotKeys
from gaugeflow.schemas import ENTRY_KEY
from gaugeflow.sources import filesystem
from gaugeflow.sources.releases import Release, open_release, publishing
from gaugeflow.sources.tables import InputError


def _union_sources(
    sources: Sequence[Release], table: str, *columns: str | Column
) -> DataFrame:
    numbered = enumerate(sources, 1)
    return union_all(
        *(
            source.read(table).select(F.lit(n).alias("source_no"), *columns)
            for n, source in numbered
        )
    )


def _open_sources(spark: SparkSession, folders: Sequence[str]) -> list[Release]:
    unique_folders = dict.fromkeys(map(partial(filesystem.qualify, spark), folders))
    sources = [open_release(spark, folder) for folder in unique_folders]
    if not sources:
        raise InputError("There is no dataset to merge")
    date_ranges = (
        _union_sources(sources, "time_axis", "obs_date")
        .groupBy("source_no")
        .agg(F.min("obs_date"), F.max("obs_date"))
    )
    if len({row[1:] for row in date_ranges.collect()}) > 1:
        raise InputError("The datasets have different time axes")
    return sources


def _merge_source_series(sources: Sequence[Release], entries: DataFrame) -> DataFrame:
    """Return each station's primary source and `hydrograph`, plus its `merged` series, `fills` and `n_conflicts`.

    Within a source, all entries of a station share the same series, so each group has one series per source.
    Series are trimmed to the station's period of record, which begins at index `start` of an `n_months` time axis.
    """

    def tag_provenance(source: Column) -> Column:
        def tag_month(discharge: Column, index: Column) -> Column:
            time_index = (F.col("start") + index).alias("time_index")
            return F.when(
                discharge.isNotNull(),
                F.struct(time_index, source["source_no"].alias("source_no")),
            )

        return F.transform(source["series"], tag_month)

    def reduce_sources(
        combine: Callable[..., Column],
        get_array: Callable[[Column], Column] = itemgetter("series"),
    ) -> Column:
        """Combine the sources element-wise by month, substituting the primary for any that lack the station."""
        arrays = [
            get_array(F.coalesce(F.get("sources", n), F.get("sources", 0)))
            for n in range(len(sources))
        ]
        return reduce(
            lambda acc, array: F.zip_with(
                acc, array, lambda left, right: combine(left, right)
            ),
            arrays,
        )

    def align_series(source: Column) -> Column:
        return source.withField(
            "series",
            pad_with_nulls(
                source["series"], source["start"] - F.col("start"), F.col("span")
            ),
        )

    stored_type = sources[0].read("variables").schema["hydrographs"].dataType
    dense = F.col("hydrographs")
    extent_cols = count_leading_nulls(dense).alias("start"), F.array_size(dense).alias(
        "n_months"
    )
    series = _union_sources(
        sources,
        "variables",
        "station_index",
        trim_nulls(dense).cast(stored_type).alias("series"),
        *extent_cols,
    )
    last_day = F.max(parse_day(F.translate("last_update", "-", "/"))).alias("last_day")
    first_entries = entries.groupBy("station_id", "source_no").agg(
        F.min("station_index").alias("station_index"), last_day
    )
    # Spark estimates arrays at a few bytes each, so hint a sort-merge join to avoid an oversized broadcast.
    grouped = (
        first_entries.join(series.hint("merge"), ["source_no", "station_index"])
        .groupBy("station_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_no", "start", "series"))
            ).alias("records"),
            F.min("start").alias("start"),
            F.expr("max(start + size(series)) - min(start)").alias("span"),
            F.max("n_months").alias("n_months"),
            format_day(F.max("last_day"), "-").alias("last_update"),
        )
    )
    primary = F.get("sources", 0)
    is_multi_source = F.size("sources") > 1
    conflicts = F.zip_with(
        reduce_sources(F.least),
        reduce_sources(F.greatest),
        lambda low, high: F.when(low < high, True),
    )
    fills = F.filter(
        reduce_sources(F.coalesce, tag_provenance),
        lambda month: month["source_no"] > primary["source_no"],
    )
    return with_columns_no_pushdown(
        grouped, sources=F.transform("records", align_series)
    ).select(
        "station_id",
        "last_update",
        "start",
        "n_months",
        primary["source_no"].alias("source_no"),
        primary["series"].alias("hydrograph"),
        F.when(is_multi_source, reduce_sources(F.coalesce))
        .otherwise(primary["series"])
        .alias("merged"),
        F.when(is_multi_source, fills).alias("fills"),
        F.when(is_multi_source, F.size(F.array_compact(conflicts)))
        .otherwise(0)
        .alias("n_conflicts"),
    )


def merge_datasets(
    spark: SparkSession, dataset_folders: Sequence[str], folder: str
) -> Release:
    """Merge published datasets in priority order, appending new stations and filling gaps in `mergedhydro`.

    The first dataset keeps its indexes and numbers and provides the template. Each station takes its entries and
    `hydrographs` from the first dataset that contains it. In addition to the standard tables, `fills` records the
    source of each filled month. Duplicate input folders are ignored, and the inputs are not modified.
    """
    sources = _open_sources(spark, dataset_folders)
    all_stations = _union_sources(sources, "stations", *STATION_COLUMNS, *ENTRY_KEY)
    entries, max_rows = write_with_metrics(materialize_joined, all_stations, "count(*)")
    series = materialize_joined(_merge_source_series(sources, entries)).hint("merge")
    hot_keys = HotKeys.of(entries, ["station_id", "source_no"], max_rows)
    summaries = series.select(*hot_keys.keys, "last_update", "n_conflicts")
    primary_entries = hot_keys.join(entries.drop("number", "last_update"), summaries)
    renumbered = numbering.number_stations(
        primary_entries.withColumnRenamed("station_index", "source_index"),
        None,
        max_rows,
        ["source_no", "source_index"],
    )
    source_attributes = {
        f"MergeSource{n}": F.lit(f"{source.folder}, release {source.number}")
        for n, source in enumerate(sources, 1)
    }
    with publishing(spark, folder) as release:
        metadata_cols = [
            *ENTRY_KEY,
            "region_code",
            "source_no",
            "source_index",
            "n_conflicts",
        ]
        stations = release.write(
            "stations", renumbered.select(*STATION_COLUMNS, *metadata_cols)
        )
        dense_cols = {
            name: pad_with_nulls(F.col(name), F.col("start"), F.col("n_months"))
            for name in ("hydrograph", "merged")
        }
        matrix = hot_keys.join(
            stations, series.drop("last_update", "n_conflicts")
        ).withColumns(dense_cols)
        variables = template.get_stored_variables(sources[0].read("variables"))
        column_mapping = template.STATION_VARIABLES | {"mergedhydro": "merged"}
        release.write_all(
            variables=template.conform_to_template(
                matrix, ["station_index"], variables, column_mapping
            ),
            fills=matrix.select("station_index", F.inline("fills")),
            exhausted_regions=numbering.exhausted_regions(stations),
            time_axis=sources[0].read("time_axis"),
            attributes=sources[0].read("attributes").withColumns(source_attributes),
        )
    return release


def read_merge_overview(release: Release) -> DataFrame:
    """Return the stations with the value counts of their primary and merged series, and the merged series' sum."""
    (n_primary, _), (n_merged, merged_sum) = series_totals(
        "hydrographs"
    ), series_totals("mergedhydro")
    totals = release.read("variables").select(
        "station_index", n_primary, n_merged, merged_sum
    )
    renamed_totals = totals.toDF("station_index", "n_own", "n_merged", "merged_sum")
    return release.read("stations").join(renamed_totals, "station_index")
