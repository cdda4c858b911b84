"""Jobs that maintain the stored catalog and the deny list."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import materialize_joined, run_concurrently
from gaugeflow.jobs.crawl import parse_catalog_pages, quarantine_pages
from gaugeflow.operators import catalog, duplicates, pages
from gaugeflow.operators.duplicates import DuplicateRule
from gaugeflow.operators.readings import filter_calendar_years, get_current_years
from gaugeflow.relational.rows import union_all
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from gaugeflow.sources.releases import (
    Release,
    find_release,
    open_release,
    publish,
    publishing,
)
from gaugeflow.sources.tables import read_table


def refresh_catalog(
    spark: SparkSession, pages_path: str, folder: str, stations_path: str | None = None
) -> Release:
    """Merge a new crawl into the stored catalog, replacing every basin the crawl has entries for.

    Publishes the new `catalog` and its `changes`. If the folder has no catalog yet, it is seeded from the
    table at `stations_path`. The job is idempotent: merging the same crawl again publishes nothing.
    """

    def open_or_seed_catalog() -> Release:
        if stations_path is not None and find_release(spark, folder) is None:
            return publish(
                spark,
                folder,
                catalog=read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA),
            )
        return open_release(spark, folder)

    current_release, parsed_df = run_concurrently(
        spark, open_or_seed_catalog, lambda: parse_catalog_pages(spark, pages_path)
    )
    crawled_df, _ = run_concurrently(
        spark,
        lambda: materialize_joined(
            pages.extract_catalog(parsed_df).replace("", None, ["name", "dispo"])
        ),
        lambda: quarantine_pages(parsed_df, folder),
    )
    current_df = current_release.read("catalog")
    merged_df = catalog.replace_basins(current_df, crawled_df)
    if (
        "changes" in current_release.schemas
        and merged_df.exceptAll(current_df)
        .union(current_df.exceptAll(merged_df))
        .isEmpty()
    ):
        return current_release
    return publish(
        spark,
        folder,
        catalog=merged_df,
        changes=catalog.compare_catalogs(current_df, crawled_df),
    )


def deny_duplicates(
    spark: SparkSession,
    stations_path: str,
    readings_path: str,
    denied_path: str,
    folder: str,
    rule: DuplicateRule = DuplicateRule(),
) -> Release:
    """Add every station that has a duplicate with a longer record to the deny list.

    Publishes those stations as `losers` and the updated deny list, deduplicated by station code, as `denied`.
    Manually entered reasons are preserved.
    """
    entries_df = read_table(spark, stations_path, GAUGE_STATIONS_SCHEMA)
    years_df = filter_calendar_years(
        get_current_years(read_table(spark, readings_path, GAUGE_READINGS_SCHEMA))
    )
    raw_denied_df = read_table(spark, denied_path, DENIED_STATIONS_SCHEMA)
    denied_df = raw_denied_df.groupBy("station_id").agg(F.min("reason").alias("reason"))
    duplicates_df = duplicates.keep_longest_record(entries_df, years_df, rule).join(
        denied_df.selectExpr("station_id", "true AS already_denied"),
        "station_id",
        "left",
    )
    with publishing(spark, folder) as release:
        losers_df = release.write("losers", duplicates_df.fillna(False))
        newly_denied_df = losers_df.filter("NOT already_denied").selectExpr(
            "station_id", "'duplicate of ' || kept_id AS reason"
        )
        release.write("denied", union_all(denied_df, newly_denied_df))
    return release
