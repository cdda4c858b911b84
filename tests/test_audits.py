"""Test the catalog and crawl audits against hand-computed results. All data errors are synthetic."""

import math

from pytest import approx

from gaugeflow.operators import audit, catalog, coordinates, crawl, pages, screening
from gaugeflow.operators.readings import get_current_years, station_record_summary
from gaugeflow.schemas import (
    ARCHIVE_FILES_SCHEMA,
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
    TEXT,
    record,
)
from tests import builders
from tests.builders import entry, month, page, series, table, collect_sorted


def basins(spark, **codes_by_basin: str):
    entries = [
        entry(code, basin) for basin, codes in codes_by_basin.items() for code in codes
    ]
    return table(spark, GAUGE_STATIONS_SCHEMA, entries)


def records(spark, **values_by_station: list):
    readings = [
        row
        for code, values in values_by_station.items()
        for row in series(code, values)
    ]
    return station_record_summary(
        get_current_years(table(spark, GAUGE_READINGS_SCHEMA, readings))
    )


def test_flags_extra_digit_as_outlier_and_ranks_fixes_by_distance_to_basin_median(
    spark,
):
    x_by_station = {
        "A": 740400.0,
        "B": 740460.0,
        "TYPO": 7400449.0,
        "DOUBLE": 1480920.0,
        "HALF": 370230.0,
    }
    rows = [
        entry(code, x=x, lon=68.0 if code == "TYPO" else 4.0)
        for code, x in x_by_station.items()
    ]
    entries_df = table(spark, GAUGE_STATIONS_SCHEMA, rows)
    outliers_df = coordinates.coordinate_outliers(entries_df)
    assert collect_sorted(outliers_df, "station_id", "axis", "basin_median") == [
        ("TYPO", "x", 740460)
    ]
    fixes = collect_sorted(
        coordinates.suggest_coordinate_fixes(entries_df),
        "fix_rank",
        "new_x",
        "distance_m",
    )
    assert fixes == [
        (1, 740449, 11),
        (2, 740049, 411),
        (3, 740044, 416),
        (4, 700449, 40011),
        (5, 400449, 340011),
    ]


def test_diagnoses_each_coordinate_fault_type(spark):
    origin = {"lon": 2.3365, "lat": 46.8}
    faults = {
        "x_y_missing": origin | {"x": math.nan},
        "other_grid": {"x": 7e5, "y": 66e5, "lat": 82.0},
        "x_y_swapped": origin | {"x": 22e5, "y": 6e5},
        "off_grid": origin | {"x": 7400449.0},
        "lon_lat_missing": {"lon": None},
        "lon_lat_swapped": {"lon": 46.8, "lat": 2.3365},
        "lon_lat_elsewhere": {"lon": 2.34, "lat": 46.8},
    }
    entries_df = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [
            entry(code, **overrides)
            for code, overrides in (faults | {"right": origin}).items()
        ],
    )
    assert collect_sorted(
        coordinates.diagnose_positions(entries_df),
        "station_id",
        "fault",
        "passes_screening",
    ) == sorted(
        (fault, fault, fault not in ("other_grid", "lon_lat_swapped"))
        for fault in faults
    )
    assert collect_sorted(
        coordinates.relocate_other_projection(entries_df), "new_lon", "new_lat"
    ) == [(approx(3), approx(46.5))]


def test_finds_identical_and_overlapping_basins_ignoring_station_order_and_duplicates(
    spark,
):
    entries_df = basins(spark, A="123", B="3211", C="12", D="34", E="5")
    assert collect_sorted(audit.identical_basin_files(entries_df)) == [
        ("A", "A", 2, 3),
        ("B", "A", 2, 3),
    ]
    assert collect_sorted(
        audit.overlapping_basin_files(entries_df),
        "basin_a",
        "basin_b",
        "n_shared",
        "overlap_kind",
    ) == [
        ("A", "B", 3, "identical"),
        ("A", "C", 2, "b_in_a"),
        ("A", "D", 1, "partial"),
        ("B", "C", 2, "b_in_a"),
        ("B", "D", 1, "partial"),
    ]


def test_station_lookup_is_case_sensitive_and_catalog_union_keeps_duplicates(spark):
    entries_df = basins(spark, B="kk", A="k")
    lookup_df = table(
        spark, DENIED_STATIONS_SCHEMA, [{"station_id": code} for code in "kkK"]
    )
    assert collect_sorted(audit.locate_stations(lookup_df, entries_df)) == [
        ("K", 0, []),
        ("k", 3, ["A", "B"]),
    ]
    union_df = catalog.union_catalogs(
        old=entries_df, new=entries_df.filter("basin_code = 'A'")
    )
    assert collect_sorted(union_df, "source", "basin_code") == [
        ("new", "A"),
        ("old", "A"),
        ("old", "B"),
        ("old", "B"),
    ]


def test_null_conflicts_with_value_but_not_with_nan(spark):
    entries = [
        entry("S"),
        entry("S", "B", area=None, name="Other"),
        entry("T", x=None),
        entry("T", "B", x=math.nan),
    ]
    assert collect_sorted(
        audit.conflicting_entries(table(spark, GAUGE_STATIONS_SCHEMA, entries))
    ) == [("S", 2, ["name", "area"])]


def test_screening_report_counts_entries_by_status_and_distinct_accepted_stations(
    spark,
):
    entries = [
        entry("K"),
        entry("K", "B"),
        entry("K", area=100.0),
        entry("N"),
        entry("K", lon=13.1),
        entry("D", "B"),
    ]
    denylist_df = table(spark, DENIED_STATIONS_SCHEMA, [{"station_id": "D"}])
    summary_df = records(spark, K=[0.0], D=[1.0], N=[None])
    classified_df = screening.classify_stations(
        table(spark, GAUGE_STATIONS_SCHEMA, entries), summary_df, denylist_df
    )
    basin_names_df = table(
        spark,
        record(basin_code=TEXT, basin_name=TEXT),
        [{"basin_code": "A", "basin_name": "Alps"}],
    )
    assert collect_sorted(
        screening.count_entries_by_status(classified_df, basin_names_df)
    ) == [
        (False, "A", "Alps", 4, 1, 1, 1, 0, 1, 1),
        (False, "B", None, 2, 0, 0, 0, 1, 1, 1),
        (True, "ALL", None, 6, 1, 1, 1, 1, 2, 1),
    ]


def test_catalog_and_series_reconciliation_includes_unmatched_stations_from_both_sides(
    spark,
):
    reconciled_df = audit.reconcile_catalog_and_series(
        basins(spark, A="ddes"), records(spark, d=[1.0], e=[None], u=[1.0])
    )
    assert collect_sorted(reconciled_df) == [
        ("d", 2, 1, 1, "has_data"),
        ("e", 1, 1, 0, "empty_series"),
        ("s", 1, 0, 0, "no_series"),
        ("u", 0, 1, 1, "not_catalogued"),
    ]


def test_series_sources_conflict_on_null_value_but_not_on_missing_date(spark):
    values_by_source = {
        "log": [1.0, None, 3.0, None, 5.0],
        "files": [1.0, None, 3.5, 4.0],
    }
    source_dfs = {
        name: table(spark, GAUGE_READINGS_SCHEMA, series("S", values))
        for name, values in values_by_source.items()
    }
    assert collect_sorted(audit.reconcile_series_sources(**source_dfs)) == [
        ("S", 5, 4, 4, 2, month(1990, 2))
    ]


def test_crawl_progress_and_pending_work_ignore_unparseable_pages_and_temp_files(spark):
    fetched_pages = [
        page("search", None, builders.search_html(A="Alps", B="Brie", C="Caux")),
        page(
            "listing",
            "A",
            builders.listing_html("S1", "S2", "S3", ("S4", "closed", "non disponible")),
        ),
        page("listing", "B", builders.listing_html()),
        *(page("sheet", code, builders.sheet_html()) for code in ("S1", "S2")),
        page("grid", "S1", builders.grid_html()),
        page("grid", "S2", "<html>"),
    ]
    parsed_df = pages.parse_pages(
        table(spark, PORTAL_PAGES_SCHEMA, fetched_pages)
    ).cache()
    assert collect_sorted(crawl.crawl_progress(parsed_df)) == [
        ("A", "Alps", True, 3, 2, 1, 1),
        ("B", "Brie", True, 0, 0, 0, 0),
        ("C", "Caux", False, 0, 0, 0, 0),
    ]
    catalog_csv = "".join(
        f"{code}{';' * 10}\n" for code in ("header", "S1", "S2", "S3")
    )
    file_contents = {
        "META/BASSIN_A.csv": catalog_csv,
        "OUTPUT/S1.csv.tmp": ";0\n",
        "OUTPUT/S3.csv": "",
    }
    files_df = table(
        spark,
        ARCHIVE_FILES_SCHEMA,
        [
            {"file_path": path, "file_text": text}
            for path, text in file_contents.items()
        ],
    )
    assert collect_sorted(crawl.pending_work(parsed_df, files_df)) == [
        ("basin", "B", True),
        ("basin", "C", False),
        ("station", "S1", True),
        ("station", "S2", False),
    ]
