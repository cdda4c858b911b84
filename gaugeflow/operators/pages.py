"""Extract basins, stations and readings from stored portal pages.

`parse_pages` parses each page in its input partition and drops the HTML, so only the small extracted
content is shuffled. The other operators consume its output.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import COUNTRY, MID_MONTH_DAY
from gaugeflow.execution import with_columns_no_pushdown
from gaugeflow.functions import layouts
from gaugeflow.functions.arrays import keep_last_per_key
from gaugeflow.functions.markup import blank_markup_comments
from gaugeflow.functions.projection import (
    LAMBERT_II_EXTENDED,
    LambertGrid,
    with_lon_lat,
)
from gaugeflow.relational.rows import keep_latest_by_key
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA

_LAYOUT_PARSERS = {
    "search": layouts.search_options,
    "listing": layouts.listing_rows,
    "sheet": layouts.sheet_fields,
    "grid": layouts.grid_rows,
}

# Availability text that the portal shows for stations with no discharge data.
_UNAVAILABLE_MARKER = "non disponible"


@cache
def _generic_reject_reason() -> Column:
    """Return the reject reason from the layout-independent checks, or null if the page passes them."""
    kind, html = F.col("kind"), F.col("html")
    return (
        F.when(html.isNull() | (html == ""), "empty")
        .when(~html.contains("</html>"), "cut")
        .when(
            ~kind.isin(*_LAYOUT_PARSERS)
            | (F.col("page_key").isNull() & (kind != "search")),
            "bad_key",
        )
    )


@cache
def _page_content_expr(kind: str) -> Column:
    """Build the parser expression for a page kind. Cached because it is large and each micro-batch would rebuild it."""
    matches_kind = F.col("kind") == kind
    # Spark evaluates a Python UDF on every row regardless of enclosing conditions, so pass it null for other kinds.
    return F.when(
        matches_kind & _generic_reject_reason().isNull(),
        _LAYOUT_PARSERS[kind](
            F.when(matches_kind, blank_markup_comments(F.col("html")))
        ),
    )


def parse_pages(pages: DataFrame, *kinds: str) -> DataFrame:
    """Validate and parse the pages of the given kinds, or all pages if no kind is given.

    Adds one content column per kind. Unreadable pages get a reject `reason` instead of content,
    and only those pages retain their `html`.
    """
    if kinds:
        pages = pages.filter(F.col("kind").isin(*kinds))
    kinds = kinds or tuple(_LAYOUT_PARSERS)
    is_unreadable = F.expr(" AND ".join(f"{kind} IS NULL" for kind in kinds))
    reject_columns = {
        "reason": F.coalesce(_generic_reject_reason(), F.lit("layout")),
        "html": F.col("html"),
    }
    parsed = with_columns_no_pushdown(
        pages, **{kind: _page_content_expr(kind) for kind in kinds}
    )
    return parsed.withColumns(
        {name: F.when(is_unreadable, column) for name, column in reject_columns.items()}
    )


def filter_readable_pages(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.filter(F.col(kind).isNotNull())


def get_readable_page_keys(
    parsed: DataFrame, kind: str, key_col: str, flag_col: str
) -> DataFrame:
    """Return the distinct keys of readable pages of the given kind as `key_col`, with `flag_col` set to true."""
    return (
        filter_readable_pages(parsed, kind)
        .selectExpr(f"page_key AS {key_col}", f"true AS {flag_col}")
        .distinct()
    )


def get_unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated unreadable fetches with their HTML and reject reason."""
    rejected = parsed.filter("reason IS NOT NULL")
    return rejected.select(
        "page_id", "kind", "page_key", "fetched_at", "html", "reason"
    ).distinct()


def get_latest_pages(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the page_id and content of the latest readable page of the given kind for each page_key."""
    return keep_latest_by_key(
        filter_readable_pages(parsed, kind).select("page_key", "page_id", kind),
        ["page_key"],
        "page_id",
    )


def extract_basins(parsed: DataFrame) -> DataFrame:
    """Return every basin that appears on any search page, with its latest name."""
    options = parsed.select("page_id", F.posexplode("search").alias("place", "option"))
    return options.groupBy("option.basin_code").agg(
        F.max_by("option.basin_name", F.struct("page_id", "place")).alias("basin_name"),
        F.max("page_id").alias("page_id"),
    )


def filter_available(stations: DataFrame) -> DataFrame:
    """Drop stations that the portal marks as having no discharge data. Any other `dispo` value is kept."""
    return stations.filter(~F.col("dispo").eqNullSafe(_UNAVAILABLE_MARKER))


def explode_listing_rows(listings: DataFrame) -> DataFrame:
    """Explode listing pages into their rows, with each row's position on the page as `place`."""
    exploded = listings.select(
        F.col("page_key").alias("basin_code"),
        F.posexplode("listing").alias("place", "row"),
    )
    return exploded.select("basin_code", "place", "row.*")


def get_listed_stations(listings: DataFrame) -> DataFrame:
    """Return the available stations, numbered in page order. Expects one listing per basin.

    A duplicated station keeps its first position and its last text. Each window partition covers only one page.
    """
    stations = (
        filter_available(explode_listing_rows(listings))
        .groupBy("basin_code", "station_id")
        .agg(
            F.min("place").alias("place"),
            F.max_by(F.struct("name", "dispo"), "place").alias("last"),
        )
    )
    row_pos = (
        F.row_number()
        .over(Window.partitionBy("basin_code").orderBy("place"))
        .cast("long")
        - 1
    )
    return stations.select(
        "basin_code", "station_id", row_pos.alias("row_pos"), "last.name", "last.dispo"
    )


def extract_station_list(parsed: DataFrame) -> DataFrame:
    """Return each basin's available stations from its latest readable listing."""
    return get_listed_stations(get_latest_pages(parsed, "listing"))


def extract_station_sheets(parsed: DataFrame) -> DataFrame:
    """Return each station's position, river, altitude and area from its latest readable sheet."""
    return get_latest_pages(parsed, "sheet").select(
        F.col("page_key").alias("station_id"), "page_id", "sheet.*"
    )


def reproject_stations(
    sheets: DataFrame, grid: LambertGrid = LAMBERT_II_EXTENDED
) -> DataFrame:
    """Add WGS84 `lon` and `lat` to rows with `x` and `y`."""
    return with_lon_lat(sheets, grid)


def join_station_sheet(
    listed_stations: DataFrame,
    sheets: DataFrame,
    grid: LambertGrid = LAMBERT_II_EXTENDED,
    country: str = COUNTRY,
) -> DataFrame:
    """Build catalog entries by left-joining listed stations to their sheets. Sheet fields are null if unmatched."""
    entries = listed_stations.join(
        reproject_stations(sheets, grid), "station_id", "left"
    )
    return entries.withColumn("country", F.lit(country)).select(
        *GAUGE_STATIONS_SCHEMA.names
    )


def get_offered_listings(parsed: DataFrame) -> DataFrame:
    """Return the latest readable listing of each basin that appears on a search page."""
    basin_keys = extract_basins(parsed).select(F.col("basin_code").alias("page_key"))
    return get_latest_pages(parsed, "listing").join(basin_keys, "page_key", "left_semi")


def extract_catalog(parsed: DataFrame) -> DataFrame:
    """Build the station catalog from the search, listing and sheet pages."""
    return join_station_sheet(
        get_listed_stations(get_offered_listings(parsed)),
        extract_station_sheets(parsed),
    )


def extract_discharge_grids(parsed: DataFrame) -> DataFrame:
    """Return the year rows of each station's latest readable grid, as they appear on the page."""
    rows = get_latest_pages(parsed, "grid").select(
        "page_key", "page_id", F.posexplode("grid").alias("row_pos", "row")
    )
    return rows.select(
        F.col("page_key").alias("station_id"), "row_pos", "page_id", "row.*"
    )


def grid_readings(grid: Column | str) -> Column:
    """Flatten a grid into a sorted array of (obs_date, discharge), keeping the last row for duplicate months."""

    def to_monthly_readings(row: Column, row_pos: Column) -> Column:
        def to_reading(discharge: Column, month_index: Column) -> Column:
            obs_date = F.make_date(
                row["obs_year"], month_index + 1, F.lit(MID_MONTH_DAY)
            )
            return F.struct(
                obs_date.alias("obs_date"),
                row_pos.alias("row_pos"),
                discharge.alias("discharge"),
            )

        return F.transform(row["discharges"], to_reading)

    return keep_last_per_key(
        F.flatten(F.transform(grid, to_monthly_readings)), "obs_date"
    )


def unpivot_months(grids: DataFrame) -> DataFrame:
    """Unpivot each grid page into one row per month, dated the 15th."""
    months = grids.select(
        F.col("page_key").alias("station_id"),
        "page_id",
        F.inline(grid_readings("grid")),
    )
    return months.select("station_id", "obs_date", "discharge", "page_id")
