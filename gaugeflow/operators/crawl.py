"""Report crawl status: readable pages, pending work and damaged files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.execution import with_columns_no_pushdown, materialize
from gaugeflow.functions.arrays import array_sum
from gaugeflow.functions.paths import CATALOG_FILES, SERIES_FILES, CsvFileSpec
from gaugeflow.operators.pages import (
    extract_basins,
    extract_station_list,
    get_readable_page_keys,
    filter_readable_pages,
    get_unreadable_pages,
)
from gaugeflow.relational.ordering import with_adjacent_row
from gaugeflow.relational.skew import HotKeys, lookup_join
from gaugeflow.sources import archive


def strip_page_content(parsed: DataFrame, *kinds: str) -> DataFrame:
    """Replace the parsed content of the given page kinds with a readability flag to reduce storage."""
    return parsed.withColumns(
        {kind: F.when(F.col(kind).isNotNull(), True) for kind in kinds}
    )


def reject_pages(parsed: DataFrame) -> DataFrame:
    """Return the unreadable fetches, with `has_readable` set if another fetch of the same page is readable."""
    join_key = F.struct("kind", "page_key").alias("page")
    readable = (
        parsed.filter("reason IS NULL")
        .select(join_key, F.lit(True).alias("has_readable"))
        .distinct()
    )
    rejected = lookup_join(
        get_unreadable_pages(parsed).select("*", join_key), readable, ["page"], "left"
    )
    return rejected.drop("page").fillna({"has_readable": False})


def pages_to_refetch(rejected: DataFrame) -> DataFrame:
    """Return each (kind, page_key) with no readable fetch, with its attempt count and last failure reason."""
    return (
        rejected.filter("NOT has_readable")
        .groupBy("kind", "page_key")
        .agg(
            F.count("*").alias("n_attempts"),
            F.max_by("reason", "page_id").alias("last_reason"),
        )
    )


def crawl_progress(parsed: DataFrame) -> DataFrame:
    """For each available basin, count the listed stations with a readable sheet, a readable grid, and both."""
    page_availability = parsed.groupBy(F.col("page_key").alias("station_id")).agg(
        (F.count("sheet") > 0).alias("has_sheet"),
        (F.count("grid") > 0).alias("has_grid"),
    )
    counts = (
        extract_station_list(parsed)
        .join(page_availability, "station_id", "left")
        .groupBy("basin_code")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if("has_sheet").alias("n_with_sheet"),
            F.count_if("has_grid").alias("n_with_grid"),
            F.count_if(F.col("has_sheet") & F.col("has_grid")).alias("n_complete"),
        )
    )
    basins = extract_basins(parsed).drop("page_id")
    basin_status = basins.join(
        get_readable_page_keys(parsed, "listing", "basin_code", "has_listing"),
        "basin_code",
        "left",
    )
    return basin_status.join(counts, "basin_code", "left").fillna(False).fillna(0)


def station_sheet_history(parsed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station sheets, with one row per run of fetches with identical fields."""
    sheets = filter_readable_pages(parsed, "sheet").withColumnRenamed(
        "page_key", "station_id"
    )
    fetches = materialize(
        sheets.select("station_id", "page_id", "fetched_at", "sheet").distinct()
    )
    window_args = ["station_id"], ["page_id"], HotKeys.of(fetches, ["station_id"])
    changes = (
        with_adjacent_row(fetches, *window_args, columns=["sheet"], step=-1)
        .filter(~F.col("sheet").eqNullSafe(F.col("adjacent.sheet")))
        .withColumnsRenamed({"position": "fetch_no", "group_size": "all_fetches"})
        .drop("adjacent")
    )
    return with_adjacent_row(
        changes, *window_args, columns=["fetched_at", "fetch_no"], step=1
    ).select(
        "station_id",
        (F.col("position") + 1).cast("int").alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.col("adjacent.fetched_at").alias("valid_to"),
        (F.coalesce("adjacent.fetch_no", "all_fetches") - F.col("fetch_no")).alias(
            "n_fetches"
        ),
        "sheet.*",
    )


def pending_work(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Compute `unfinished_work` for an archive given as a DataFrame of file paths and contents."""
    return unfinished_work(
        parsed,
        archive.select_valid_entries(archive.parse_catalog_records(files)),
        files,
    )


def unfinished_work(
    parsed: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the available basins and catalogued stations with no `file_path`, flagging those with a readable page."""

    def find_missing_files(
        work_kind: str, expected: DataFrame, file_spec: CsvFileSpec, page_kind: str
    ) -> DataFrame:
        key = file_spec.key
        missing = (
            expected.select(key)
            .distinct()
            .join(archive.filter_family_files(files, file_spec), key, "left_anti")
        )
        return missing.join(
            get_readable_page_keys(parsed, page_kind, key, "ready"), key, "left"
        ).select(
            F.lit(work_kind).alias("work_kind"),
            F.col(key).alias("work_key"),
            F.col("ready").isNotNull().alias("page_ready"),
        )

    pending_basins = find_missing_files(
        "basin", extract_basins(parsed), CATALOG_FILES, "listing"
    )
    return pending_basins.union(
        find_missing_files("station", catalog, SERIES_FILES, "grid")
    )


def damaged_files(parts: DataFrame) -> DataFrame:
    """Find empty, truncated or malformed files that a restarted crawl would treat as complete.

    `parts` is the output of `archive.read_archive`. Each part is validated map-side, so only its counts are shuffled.
    """
    validated = with_columns_no_pushdown(
        parts, accepted=archive.record_validity_flags("file_path", "file_text")
    )
    file_stats = (
        validated.filter("accepted IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.sum(F.size(F.array_remove("accepted", False))).alias("n_accepted"),
            F.sum(F.size(F.array_remove("accepted", True))).alias("n_rejected"),
            F.max_by(
                F.col("file_text").endswith("\n"),
                F.expr("if(file_text = '', NULL, start)"),
            ).alias("ends_line"),
        )
    )
    damage_type = (
        F.when(F.isnull("ends_line"), "empty")
        .when(~F.col("ends_line"), "cut")
        .when(F.col("n_rejected") > 0, "bad_records")
        .when(F.col("n_accepted") == 0, "header_only")
    )
    return file_stats.select(
        "file_path", damage_type.alias("damage"), "n_accepted", "n_rejected"
    ).filter("damage IS NOT NULL")


def file_inventory(parts: DataFrame) -> DataFrame:
    """Summarize each file in `parts` (from `archive.read_archive`): record count, first and last key, control total.

    The control total is the sum of areas for a catalog file and the sum of discharges for a series file.
    """
    parsed_parts = with_columns_no_pushdown(
        parts, records=archive.extract_key_value_pairs("file_path", "file_text")
    )
    numbers = F.array_compact("records.number")
    sort_key = F.when(F.size("records") > 0, F.col("start"))
    part_stats = parsed_parts.filter("records IS NOT NULL").select(
        "file_path",
        sort_key.alias("order"),
        F.size("records").alias("n_records"),
        F.get("records", 0)["key"].alias("first_key"),
        F.try_element_at("records", F.lit(-1))["key"].alias("last_key"),
        F.size(numbers).alias("n_numbers"),
        F.when(F.size(numbers) > 0, array_sum(numbers)).alias("number_sum"),
    )
    return part_stats.groupBy("file_path").agg(
        F.sum("n_records").alias("n_records"),
        F.min_by("first_key", "order").alias("first_key"),
        F.max_by("last_key", "order").alias("last_key"),
        F.sum("n_numbers").alias("n_numbers"),
        F.sum("number_sum").alias("number_sum"),
    )
