"""Read and write the CSV archive: one catalog file per basin and one series file per station.

    <folder>/META/BASSIN_<basin_code>.csv
    <folder>/OUTPUT/<station_id>.csv

The parsers take a DataFrame of (file_path, file_text), so they work on a folder, a file stream or a
packed archive. They process each file independently, without a shuffle. Folder scans get their file list from the
inventory and read large files in byte ranges.

File names contain the code verbatim. A code that is not valid in a file name, such as one containing `/`, gets no
file and is recorded in the table `<folder>/unnamed`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown, run_concurrently
from gaugeflow.functions import delimited
from gaugeflow.functions.arrays import bind, keep_last_per_key, array_drop_first
from gaugeflow.functions.dates import format_day, parse_day
from gaugeflow.functions.numbers import finite_or_null, parse_numeral
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES, CsvFileSpec
from gaugeflow.functions.text import null_if_empty
from gaugeflow.relational.rows import keep_latest_by_key, union_all
from gaugeflow.schemas import (
    CATALOG_RECORD_SCHEMA,
    DOUBLE,
    GAUGE_STATIONS_SCHEMA,
    INVALID_CODES_SCHEMA,
)
from gaugeflow.sources import text_files
from gaugeflow.sources.byte_ranges import read_in_ranges
from gaugeflow.sources.inventory import Inventory, Listing
from gaugeflow.sources.keyed_table import KeyedTable

DIRECTORIES = (CATALOG_FILES.directory, SERIES_FILES.directory)

# Larger files are read in byte ranges of this size. A task parses one range in about a second.
_PART_BYTES = 2 << 20


def filter_family_files(files: DataFrame, spec: CsvFileSpec) -> DataFrame:
    """Keep the files that match `spec` and add the key column extracted from the file name."""
    keyed_df = files.withColumn(spec.key, spec.key_from_path(F.col("file_path")))
    return keyed_df.filter(
        F.col("file_path").startswith(spec.directory) & F.col(spec.key).isNotNull()
    )


def list_family_files(spark: SparkSession, folder: str, spec: CsvFileSpec) -> Listing:
    """List the files in the directory given by `spec`."""
    return Inventory(spark, folder, spec.directory).listing()


def locate_files(codes: DataFrame, folder: str, spec: CsvFileSpec) -> Listing:
    """Look up the existing files for the given basin or station codes without listing the directory."""
    paths = codes.select(spec.path_of(F.col(spec.key)).alias("file_path")).dropna()
    return Inventory(codes.sparkSession, folder, spec.directory).locate(paths)


def as_single_part_files(files: DataFrame) -> DataFrame:
    """Represent each whole file, such as one from a packed archive, as a single part at offset 0."""
    return files.select("file_path", F.lit(0).cast("long").alias("start"), "file_text")


def _read_parts_with_header(
    files: DataFrame, folder: str, spec: CsvFileSpec, part_bytes: int
) -> DataFrame:
    """Read files in ranges, prepending the header to each non-empty part after the first so it parses like a file."""
    parts = read_in_ranges(files, folder, part_bytes, has_quoting=spec == CATALOG_FILES)
    header = F.when(
        F.expr("position > 0 AND file_text != ''"), f"{spec.header}\n"
    ).otherwise("")
    return parts.withColumn("file_text", F.concat(header, "file_text"))


def read_archive(
    spark: SparkSession, folder: str, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Read all catalog and series files in a folder, including empty ones, as parts (file_path, start, file_text).

    A small file is a single part. A large file is split across tasks: each part is either empty or contains a header
    line followed by complete records, and the last non-empty part has the same ending as the file.
    """
    parts = []
    for spec in (CATALOG_FILES, SERIES_FILES):
        listing = list_family_files(spark, folder, spec)
        files = filter_family_files(listing.files, spec).drop(spec.key)
        is_large = F.col("n_bytes") > part_bytes
        parts.append(
            as_single_part_files(
                text_files.read_text_files(files.filter(~is_large), folder)
            )
        )
        if listing.largest > part_bytes:
            parts.append(
                _read_parts_with_header(
                    files.filter(is_large), folder, spec, part_bytes
                ).drop("position")
            )
    return union_all(*parts)


def filter_codes_with_files(
    codes: DataFrame, folder: str, spec: CsvFileSpec
) -> DataFrame:
    """Return the basin or station codes that have a file, regardless of its content."""
    return filter_family_files(locate_files(codes, folder, spec).files, spec).select(
        spec.key
    )


def _split_catalog_records(file_text: Column | str) -> Column:
    return array_drop_first(delimited.split_records(file_text), 1)


def _catalog_reject_reason(record: Column, fields: Column) -> Column:
    return (
        F.when(~delimited.has_closed_quotes(record), "open_quote")
        .when(F.size(fields) != len(CATALOG_RECORD_SCHEMA), "field_count")
        .when(F.get(fields, 0) == "", "no_station_id")
    )


def parse_catalog_records(files: DataFrame) -> DataFrame:
    """Parse catalog files into typed records, each with its `row_pos` and a reject `reason` (null if valid)."""
    return _parse_catalog_parts(files.withColumn("position", F.lit(0)))


def read_catalog_records(
    spark: SparkSession, folder: str, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Read a folder's catalog files as `parse_catalog_records` output. Large files are split across tasks."""
    listing = list_family_files(spark, folder, CATALOG_FILES)
    if listing.largest <= part_bytes:
        return parse_catalog_records(text_files.read_text_files(listing.files, folder))
    return _parse_catalog_parts(
        read_in_ranges(listing.files, folder, part_bytes, has_quoting=True)
    )


def _parse_catalog_parts(parts: DataFrame) -> DataFrame:
    """Parse catalog file parts, skipping each file's header. `position` is the number of records before a part."""
    raw_records = F.posexplode(delimited.split_records("file_text")).alias(
        "index", "record"
    )
    records = (
        filter_family_files(parts, CATALOG_FILES)
        .select("file_path", "basin_code", "position", raw_records)
        .withColumn("row_pos", F.col("position") + F.col("index") - 1)
        .filter("row_pos >= 0")
    )
    record, fields = F.col("record"), F.col("fields")
    typed_cols = [
        (parse_numeral if field.dataType == DOUBLE else null_if_empty)(
            F.get(fields, index)
        ).alias(field.name)
        for index, field in enumerate(CATALOG_RECORD_SCHEMA)
    ]
    reason = _catalog_reject_reason(record, fields).alias("reason")
    return with_columns_no_pushdown(
        records, fields=delimited.split_fields(record)
    ).select(
        "file_path",
        "basin_code",
        F.col("row_pos").cast("long"),
        *typed_cols,
        reason,
        "record",
    )


def select_valid_entries(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NULL").select(*GAUGE_STATIONS_SCHEMA.names)


def rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("reason IS NOT NULL").select(
        "file_path", "row_pos", "reason", "record"
    )


def _extract_dated_lines(file_text: Column | str) -> Column:
    """Return the non-empty data lines of a series file as (obs_date, line_no, line). Malformed lines get a null date."""

    def parse_line(line: Column, index: Column) -> Column:
        obs_date = F.when(
            _has_two_fields(line), parse_day(F.substring_index(line, ";", 1))
        )
        return F.struct(
            obs_date.alias("obs_date"), (index + 1).alias("line_no"), line.alias("line")
        )

    lines = array_drop_first(
        F.transform(delimited.split_lines(file_text), parse_line), 1
    )
    return F.filter(lines, lambda line: line["line"] != "")


def _has_two_fields(line: Column) -> Column:
    return line.rlike(r"\A[^;]*+;[^;]*+\z")


def parse_series_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse series files into valid lines and rejected lines, the latter with a `reason`.

    Lines are deduplicated by date, keeping the last one even if its value is missing. `passthrough_cols` names
    additional columns of `files` to keep.
    """
    deduped_lines = F.inline(
        keep_last_per_key(_extract_dated_lines("file_text"), "obs_date")
    )
    lines = filter_family_files(files, SERIES_FILES).select(
        "file_path", "station_id", *passthrough_cols, deduped_lines
    )
    line = F.col("line")
    is_rejected = F.col("obs_date").isNull()
    return lines.withColumns(
        {
            "discharge": F.when(
                ~is_rejected, parse_numeral(F.substring_index(line, ";", -1))
            ),
            "reason": F.when(
                is_rejected,
                F.when(_has_two_fields(line), "bad_date").otherwise("field_count"),
            ),
            "line": F.when(is_rejected, line),
        }
    )


def read_series_lines(
    listing: Listing, folder: str, part_bytes: int = _PART_BYTES
) -> DataFrame:
    """Read the listed files as `parse_series_lines` output. Only lines from files read in ranges need a shuffle."""
    is_large = F.col("n_bytes") > part_bytes
    small_file_lines = parse_series_lines(
        text_files.read_text_files(listing.files.filter(~is_large), folder)
    )
    if listing.largest <= part_bytes:
        return small_file_lines
    parts = _read_parts_with_header(
        listing.files.filter(is_large), folder, SERIES_FILES, part_bytes
    )
    lines = parse_series_lines(parts, "position").withColumn(
        "line_no", F.expr("int(greatest(position - 1, 0) + line_no)")
    )
    keyed_df = lines.withColumn(
        "if_rejected", F.when(F.col("obs_date").isNull(), F.col("line_no"))
    )
    deduped_df = keep_latest_by_key(
        keyed_df,
        ["file_path", "station_id", "obs_date", "if_rejected", "line", "reason"],
        "line_no",
    )
    return small_file_lines.unionByName(deduped_df.select(*small_file_lines.columns))


def select_valid_readings(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NULL").select("station_id", "obs_date", "discharge")


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line"
    )


def _when_file_family(
    file_path: str, catalog_value: Column, series_value: Column
) -> Column:
    is_catalog, is_series = (
        spec.key_from_path(F.col(file_path)).isNotNull()
        for spec in (CATALOG_FILES, SERIES_FILES)
    )
    return F.when(is_catalog, catalog_value).when(is_series, series_value)


def record_validity_flags(file_path: str, file_text: str) -> Column:
    """Return an array with a validity flag per record of a catalog or series file, or null for any other file."""

    def is_valid(record: Column) -> Column:
        return bind(
            delimited.split_fields(record),
            lambda fields: _catalog_reject_reason(record, fields).isNull(),
        )

    series_flags = F.transform(
        _extract_dated_lines(file_text), lambda line: line["obs_date"].isNotNull()
    )
    return _when_file_family(
        file_path,
        F.transform(_split_catalog_records(file_text), is_valid),
        series_flags,
    )


def extract_key_value_pairs(file_path: str, file_text: str) -> Column:
    """Return each record's first field and its area (catalog) or discharge (series), or null for any other file."""

    def to_pairs(records: Column, value_index: int) -> Column:
        def to_pair(fields: Column) -> Column:
            return F.struct(
                F.get(fields, 0).alias("key"),
                parse_numeral(F.get(fields, value_index)).alias("number"),
            )

        return F.transform(records, to_pair)

    entries = F.transform(_split_catalog_records(file_text), delimited.split_fields)
    lines = F.array_remove(array_drop_first(delimited.split_lines(file_text), 1), "")
    readings = F.transform(lines, lambda line: F.split(line, ";"))
    return _when_file_family(
        file_path,
        to_pairs(entries, CATALOG_RECORD_SCHEMA.names.index("area")),
        to_pairs(readings, 1),
    )


def scan_station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid entries from a folder's catalog files."""
    return select_valid_entries(read_catalog_records(spark, folder))


def scan_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid readings from a folder's series files, one row per station and date.

    A filter on `station_id` prunes the files that are opened. To filter by a DataFrame of stations, see `locate_files`.
    """
    return select_valid_readings(
        read_series_lines(list_family_files(spark, folder, SERIES_FILES), folder)
    )


def invalid_codes_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of codes that got no file in their `directory` because they are not valid in a file name."""
    return KeyedTable(
        spark, f"{folder}/unnamed", INVALID_CODES_SCHEMA, INVALID_CODES_SCHEMA.names
    )


def _write_family_files(
    spec: CsvFileSpec,
    codes: DataFrame,
    chunks: DataFrame,
    folder: str,
    write_fn: Callable,
) -> int:
    spark = codes.sparkSession
    path = spec.path_of(F.col(spec.key))

    def quarantine_invalid_codes() -> None:
        invalid_df = (
            codes.filter(path.isNull())
            .select(F.lit(spec.directory), spec.key)
            .toDF(*INVALID_CODES_SCHEMA.names)
        )
        if not invalid_df.isEmpty():
            invalid_codes_table(spark, folder).insert_new(invalid_df)

    headers = codes.select(
        spec.key, F.lit(None).alias("position"), F.lit(f"{spec.header}\n").alias("text")
    )
    valid_df = (
        with_columns_no_pushdown(chunks.unionByName(headers), file_path=path)
        .filter("file_path IS NOT NULL")
        .drop(spec.key)
    )
    n_written, _ = run_concurrently(
        spark,
        partial(write_fn, valid_df, folder, [spec.directory]),
        quarantine_invalid_codes,
    )
    return n_written


def write_station_catalog(basins: DataFrame, entries: DataFrame, folder: str) -> int:
    """Write one catalog file per basin, with its entries ordered by `row_pos`. `basins` must be distinct."""
    fields = [
        (
            finite_or_null(field.name)
            if field.dataType == DOUBLE
            else delimited.quote_field(F.col(field.name))
        )
        for field in CATALOG_RECORD_SCHEMA
    ]
    records = entries.select(
        "basin_code",
        F.col("row_pos").alias("position"),
        delimited.format_record(*fields).alias("text"),
    )
    return _write_family_files(
        CATALOG_FILES, basins, records, folder, text_files.write_uneven_files
    )


def write_discharge(stations: DataFrame, blocks: DataFrame, folder: str) -> int:
    """Write one series file per station, with its readings ordered by date. `stations` must be distinct.

    Each row of `blocks` has a station_id and `readings`, a sorted array of (obs_date, discharge). A
    station's blocks must not overlap in time.
    """

    def format_line(reading: Column) -> Column:
        return delimited.format_record(
            format_day(reading["obs_date"], "/"), reading["discharge"]
        )

    chunks = blocks.filter(F.size("readings") > 0).select(
        "station_id",
        F.get("readings", 0)["obs_date"].alias("position"),
        F.array_join(F.transform("readings", format_line), "").alias("text"),
    )
    return _write_family_files(
        SERIES_FILES, stations, chunks, folder, text_files.write_text_files
    )


def unpack_files(files: DataFrame, folder: str) -> int:
    """Restore a folder from a packed archive, a DataFrame of (file_path, file_text)."""
    chunks = files.selectExpr("file_path", "0 AS position", "file_text AS text")
    return text_files.write_text_files(chunks, folder, DIRECTORIES)
