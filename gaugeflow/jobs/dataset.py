"""Jobs that publish the time-by-station discharge dataset.

A dataset release contains these tables:

- `stations`: one row per station index, with exact data types and the key of its catalog entry.
- `variables`: the same rows conformed to the template, with the series stored as arrays along the time axis.
- `time_axis`: one row per month. `attributes`: a single row of dataset-level metadata.
- `excluded`: the excluded entries and the reason. `exhausted_regions`: region codes with no station numbers left.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import schemas
from gaugeflow.config import (
    DEFAULT_CONFIG,
    NUMBER_FILL_VALUE,
    SERIES_FILL_VALUE,
    TEXT_FILL_VALUE,
    DatasetConfig,
)
from gaugeflow.execution import (
    materialize,
    materialize_joined,
    write_with_metrics,
    run_concurrently,
)
from gaugeflow.functions.arrays import array_sum, bind
from gaugeflow.functions.numbers import is_finite, widen
from gaugeflow.functions.paths import SERIES_FILES
from gaugeflow.operators import numbering, screening, series, template
from gaugeflow.operators.catalog import fill_sentinels, project_station
from gaugeflow.operators.readings import (
    filter_calendar_years,
    get_current_years,
    station_record_summary,
)
from gaugeflow.operators.regions import RegionLayer, assign_region, prepare_regions
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.relational.skew import lookup_join
from gaugeflow.schemas import ENTRY_KEY, GAUGE_READINGS_SCHEMA, GAUGE_STATIONS_SCHEMA
from gaugeflow.sources import archive
from gaugeflow.sources.releases import (
    Release,
    find_release,
    open_release,
    publish,
    publishing,
)
from gaugeflow.sources.tables import (
    InputError,
    read_table,
    require_path,
    read_validated_table,
)

STATION_COLUMNS = [
    "station_index",
    "station_id",
    "number",
    "wmo_reg",
    "wmo_subreg",
    "name",
    "river",
    "country",
    "last_update",
    "file_date",
    "altitude",
    "area",
    "lat",
    "lon",
]

_COUNT_UNNUMBERED_SQL = "count(region_code) - count(number)"


def prepare_region_layer(
    spark: SparkSession, vertices_path: str, folder: str
) -> Release:
    """Precompute a region layer that other jobs can read instead of the vertex table.

    Publishes `polygons` and their geometry as `arcs`.
    """
    layer = prepare_regions(
        read_table(spark, vertices_path, schemas.REGION_VERTICES_SCHEMA)
    )
    return publish(spark, folder, polygons=layer.polygons, arcs=layer.arcs)


def read_region_layer(spark: SparkSession, path: str) -> RegionLayer:
    """Load the region layer from `prepare_region_layer` output or a vertex table. Raise if it is empty."""
    prepared = find_release(spark, path)
    if prepared is not None:
        layer = RegionLayer(prepared.read("arcs"), prepared.read("arcs").count())
    else:
        layer = prepare_regions(
            read_validated_table(spark, path, schemas.REGION_VERTICES_SCHEMA)
        )
    if not layer.n_arcs:
        raise InputError(f"{path} has no rows")
    return layer


@dataclass(frozen=True)
class Lookups:
    """Reference data for a dataset build: the deny list, region layer and template variables."""

    denied: DataFrame
    layer: RegionLayer
    variables: list[template.TemplateVariable]

    def along(self, axis: str | None) -> list[template.TemplateVariable]:
        return [variable for variable in self.variables if variable.axis == axis]


def load_lookups(
    spark: SparkSession,
    denied_path: str,
    regions_path: str,
    template_path: str | None,
    config: DatasetConfig,
) -> Lookups:
    """Validate and load the lookups, so that a missing input fails the job before it writes anything."""

    def read_variables() -> list[template.TemplateVariable]:
        template_rows = None
        if template_path is not None:
            template_rows = read_validated_table(
                spark, template_path, schemas.TEMPLATE_VARIABLES_SCHEMA
            )
        return template.get_dataset_variables(template_rows, config.calendar)

    loaded = run_concurrently(
        spark,
        lambda: read_validated_table(
            spark, denied_path, schemas.DENIED_STATIONS_SCHEMA
        ),
        lambda: read_region_layer(spark, regions_path),
        read_variables,
    )
    return Lookups(*loaded)


def _build_attributes_table(
    spark: SparkSession, config: DatasetConfig, **extra_attributes: str
) -> DataFrame:
    attributes = {
        "history": config.title,
        "metadata": "Missing values are stored as null",
        "Source": config.source,
        "MergeSource1": config.source,
        "ConversionDate": config.conversion_date.isoformat(),
        **extra_attributes,
    }
    schema = schemas.record(**dict.fromkeys(attributes, schemas.TEXT))
    return create_literal_df(spark, [attributes.values()], schema)


def _build_station_table(
    included: DataFrame,
    layer: RegionLayer,
    config: DatasetConfig,
    published: DataFrame | None,
    max_rows: int,
) -> DataFrame:
    if published is not None:
        # Don't join on row_pos: it changes when a basin is recrawled.
        included = included.join(published, ["basin_code", "station_id"], "left_anti")
    with_region = assign_region(included, layer, max_rows)
    numbered = project_station(
        numbering.number_stations(with_region, published, max_rows), config
    )
    stations = numbered.select(
        *STATION_COLUMNS, *ENTRY_KEY, "region_code", "first_release"
    )
    return stations if published is None else stations.unionByName(published)


def write_dataset(
    release: Release,
    entries: DataFrame,
    years: DataFrame,
    lookups: Lookups,
    config: DatasetConfig = DEFAULT_CONFIG,
    published: DataFrame | None = None,
) -> None:
    """Write the dataset tables from catalog entries and materialized yearly rows.

    All `published` stations are retained with their indexes and numbers, and their series are refreshed.
    """
    spark, calendar = release.spark, config.calendar
    summaries = station_record_summary(years)
    # The row count observed during this write bounds all downstream entry tables, so joins need no extra count.
    entries, n_entries = write_with_metrics(materialize, entries, "count(*)")
    max_rows = n_entries + (0 if published is None else published.count())
    classified = materialize_joined(
        screening.classify_stations(
            entries, summaries, lookups.denied, config, max_rows
        )
    )
    included = screening.filter_kept_entries(classified).withColumn(
        "first_release", F.lit(release.number)
    )
    if published is not None:
        last_updates = summaries.select("station_id", "last_update")
        published = lookup_join(
            published.drop("last_update"), last_updates, ["station_id"], "left"
        )

    def write_station_tables() -> None:
        stations = _build_station_table(
            included, lookups.layer, config, published, max_rows
        )
        stations, n_unnumbered = write_with_metrics(
            partial(release.write, "stations"), stations, _COUNT_UNNUMBERED_SQL
        )
        matrix = series.hydrograph_matrix(
            stations, filter_calendar_years(years, calendar), calendar, at_most=max_rows
        )
        release.write_all(
            variables=template.conform_to_template(
                matrix,
                ["station_index"],
                lookups.along(template.STATIONS),
                template.STATION_VARIABLES,
            ),
            exhausted_regions=numbering.exhausted_regions(
                stations if n_unnumbered else stations.limit(0)
            ),
        )

    def write_auxiliary_tables() -> None:
        months = series.build_month_spine(spark, calendar)
        attributes = _build_attributes_table(spark, config)
        release.write_all(
            excluded=screening.filter_excluded_entries(classified),
            time_axis=template.conform_to_template(
                months,
                months.columns,
                lookups.along(template.TIME),
                template.TIME_VARIABLES,
            ),
            attributes=template.conform_to_template(
                attributes, attributes.columns, lookups.along(None), {}
            ),
        )

    run_concurrently(spark, write_station_tables, write_auxiliary_tables)


def _materialize_current_years(
    spark: SparkSession, readings_path: str, fetched_before: datetime | None
) -> DataFrame:
    reading_log = read_validated_table(spark, readings_path, GAUGE_READINGS_SCHEMA)
    if fetched_before is not None:
        reading_log = reading_log.filter(F.col("fetched_at") < fetched_before)
    return materialize(get_current_years(reading_log))


def build_dataset(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    regions_path: str,
    template_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Screen the catalog's stations, assign names, regions and numbers, and publish them with their series.

    A rerun replaces the dataset atomically.
    """
    lookups, entries, years = run_concurrently(
        spark,
        lambda: load_lookups(spark, denied_path, regions_path, template_path, config),
        lambda: read_validated_table(spark, stations_path, GAUGE_STATIONS_SCHEMA),
        lambda: _materialize_current_years(spark, readings_path, None),
    )
    with publishing(spark, folder) as release:
        write_dataset(release, entries, years, lookups, config)
    return release


def extend_dataset(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    regions_path: str,
    folder: str,
    release_no: int,
    fetched_before: datetime | None = None,
    template_path: str | None = None,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Publish an incremental release that appends new stations without renumbering existing ones.

    Indexes and numbers carry over from the previous release. If the release already exists, it is returned as is.
    `fetched_before` restricts the input to readings fetched before that time.
    """
    existing = find_release(spark, folder, release_no)
    if existing is not None:
        return existing
    published = (
        None
        if release_no == 1
        else open_release(spark, folder, release_no - 1).read("stations")
    )
    lookups, entries, years = run_concurrently(
        spark,
        lambda: load_lookups(spark, denied_path, regions_path, template_path, config),
        lambda: read_validated_table(spark, stations_path, GAUGE_STATIONS_SCHEMA),
        lambda: _materialize_current_years(spark, readings_path, fetched_before),
    )
    with publishing(spark, folder) as release:
        write_dataset(release, entries, years, lookups, config, published)
    return release


def publish_from_archive(
    spark: SparkSession,
    archive_folder: str,
    lookups: Lookups,
    folder: str,
    config: DatasetConfig,
) -> Release:
    """Publish the dataset from an archive, along with `rejected_records` and `rejected_lines`.

    Series file paths are derived from the catalog's station codes. The series directory is not listed,
    and no other series files are opened.
    """
    records = materialize(archive.read_catalog_records(spark, archive_folder))
    listing = archive.locate_files(
        archive.select_valid_entries(records), archive_folder, SERIES_FILES
    )
    lines = materialize(archive.read_series_lines(listing, archive_folder))
    years = materialize(
        get_current_years(lines.filter("reason IS NULL"), order="line_no")
    )
    with publishing(spark, folder) as release:
        run_concurrently(
            spark,
            lambda: write_dataset(
                release, archive.select_valid_entries(records), years, lookups, config
            ),
            lambda: release.write(
                "rejected_records", archive.rejected_records(records).hint("rebalance")
            ),
            lambda: release.write(
                "rejected_lines", archive.rejected_lines(lines).hint("rebalance")
            ),
        )
    return release


def build_dataset_from_files(
    spark: SparkSession,
    archive_folder: str,
    denied_path: str,
    regions_path: str,
    template_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Publish the dataset directly from an archive folder.

    A station without a series file is treated as having no data.
    """
    require_path(spark, archive_folder)
    lookups = load_lookups(spark, denied_path, regions_path, template_path, config)
    return publish_from_archive(spark, archive_folder, lookups, folder, config)


def series_totals(series_col: str) -> tuple[Column, Column]:
    """Return the count and sum of the finite values in a series column. The sum is null if there are none."""
    finite_values = F.filter(series_col, is_finite)
    total = bind(
        finite_values,
        lambda values: F.when(
            F.size(values) > 0, array_sum(F.transform(values, widen))
        ),
    )
    return F.size(finite_values), total


def read_station_overview(release: Release) -> DataFrame:
    """Return the published stations with the `series_totals` of their hydrographs."""
    totals = release.read("variables").select(
        "station_index", *series_totals("hydrographs")
    )
    totals = totals.toDF("station_index", "n_months", "discharge_sum")
    return release.read("stations").join(totals, "station_index")


def describe_dataset(release: Release) -> DataFrame:
    """Describe the template variables of a published dataset, based on the schemas of its Parquet files."""
    paths = (release.path(name) for name in ("variables", "time_axis", "attributes"))
    return template.describe_variables(*map(release.spark.read.parquet, paths))


def number_stations(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    regions_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Assign numbers to the stations that pass screening, without building their series.

    Publishes `numbers` and `exhausted_regions` (regions with no station numbers left).
    """

    def screen_stations() -> tuple[DataFrame, int]:
        entries = read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
        summaries = station_record_summary(
            get_current_years(read_table(spark, readings_path, GAUGE_READINGS_SCHEMA))
        )
        denied = read_table(spark, denied_path, schemas.DENIED_STATIONS_SCHEMA)
        included = screening.filter_kept_entries(
            screening.classify_stations(entries, summaries, denied, config)
        )
        return write_with_metrics(
            materialize_joined,
            included.select(*ENTRY_KEY, "station_id", "lon", "lat"),
            "count(*)",
        )

    (points, n_points), layer = run_concurrently(
        spark, screen_stations, lambda: read_region_layer(spark, regions_path)
    )
    numbered = numbering.number_stations(
        assign_region(points, layer, n_points), at_most=n_points
    )
    columns = [
        *ENTRY_KEY,
        "station_id",
        "station_index",
        "region_code",
        "wmo_reg",
        "wmo_subreg",
        "number",
    ]
    with publishing(spark, folder) as release:
        numbers = release.write("numbers", numbered.select(*columns))
        release.write("exhausted_regions", numbering.exhausted_regions(numbers))
    return release


def export_with_sentinels(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Export all catalog entries, unscreened, with dense series and nulls replaced by fill values.

    Publishes `entries`, `time_axis` and `attributes`, which declares the fill values.
    """
    columns = [
        *ENTRY_KEY,
        "station_id",
        "name",
        "river",
        "altitude",
        "area",
        "lat",
        "lon",
    ]
    entries = fill_sentinels(
        read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA).select(*columns)
    )
    years = filter_calendar_years(
        get_current_years(read_table(spark, readings_path, GAUGE_READINGS_SCHEMA)),
        config.calendar,
    )
    attributes = _build_attributes_table(
        spark,
        config,
        metadata="Missing values are stored as the declared fill values",
        text_fill_value=TEXT_FILL_VALUE,
        number_fill_value=str(NUMBER_FILL_VALUE),
        series_fill_value=str(SERIES_FILL_VALUE),
    )
    return publish(
        spark,
        folder,
        entries=series.hydrograph_matrix(
            entries, years, config.calendar, SERIES_FILL_VALUE
        ),
        time_axis=series.build_month_spine(spark, config.calendar),
        attributes=attributes,
    )


def read_sentinel_overview(release: Release) -> DataFrame:
    """Return the `export_with_sentinels` entries with their fill value count and the sum of measured values."""
    entries = release.read("entries").withColumn(
        "measured", F.array_remove("hydrograph", SERIES_FILL_VALUE)
    )
    totals = {
        "n_fill": F.size("hydrograph") - F.size("measured"),
        "discharge_sum": array_sum("measured"),
    }
    return entries.withColumns(totals).drop("hydrograph", "measured")
