"""Tests for the jobs that maintain stored tables. Each job is idempotent."""

import math
from datetime import date

import pytest

from gaugeflow.jobs import catalog, readings
from gaugeflow.jobs.crawl import page_quarantine_table
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
)
from gaugeflow.sources.keyed_table import KeyedTable
from tests.builders import (
    entry,
    snapshot_files,
    grid_html,
    listing_html,
    page,
    make_reading,
    search_html,
    series,
    store,
    collect_sorted,
)

JANUARY = date(1990, 1, 15)
FEBRUARY = date(1990, 2, 15)


def test_upsert_resumes_after_interruption_and_handles_late_arriving_rows(
    spark, tmp_path, monkeypatch
):
    reading_rows = [
        make_reading("S", JANUARY, math.nan, day=0, reading_id=9),
        make_reading("S", JANUARY, 1.0, day=1, reading_id=5),
        make_reading("S", FEBRUARY, 2.0, day=1, reading_id=6),
    ]
    output_dir = str(tmp_path / "out")
    original_merge = KeyedTable.merge

    def run_upsert() -> int:
        readings_path = store(
            tmp_path / f"log{len(reading_rows)}", GAUGE_READINGS_SCHEMA, reading_rows
        )
        return readings.upsert_readings(spark, readings_path, output_dir, batch_days=1)

    def read_stored_rows() -> list[tuple]:
        return collect_sorted(
            readings.current_readings_table(spark, output_dir).read(),
            "obs_date",
            "discharge",
            "reading_id",
        )

    def merge_then_interrupt(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", merge_then_interrupt)
        run_upsert()
    assert read_stored_rows() == [(JANUARY, None, 9)]
    assert (run_upsert(), run_upsert()) == (1, 0)
    assert read_stored_rows() == [(JANUARY, None, 9), (FEBRUARY, 2, 6)]
    reading_rows.append(make_reading("S", FEBRUARY, 3.0, day=0, reading_id=7))
    assert run_upsert() == 1
    assert read_stored_rows() == [(JANUARY, None, 9), (FEBRUARY, 3, 7)]


@pytest.mark.parametrize("n_copies", [2, 30])
def test_validation_separates_clean_and_quarantined_rows_and_counts_every_row(
    strained, tmp_path, n_copies
):
    reading_rows = [
        *series("S", [5.0]) * n_copies,
        *series("S", [0.0, -1.0, math.nan]),
        *series("S", [-1.0], 1806),
    ]
    reading_rows.append(make_reading("S", date(1806, 1, 1), 1.0))
    release = readings.validate_readings(
        strained,
        store(tmp_path / "log", GAUGE_READINGS_SCHEMA, reading_rows),
        str(tmp_path / "out"),
    )
    assert collect_sorted(release.read("clean"), "obs_date", "discharge") == [
        (JANUARY, 0)
    ]
    assert collect_sorted(release.read("quarantine"), "verdict") == [
        ("negative",),
        ("off_calendar",),
        ("off_day",),
    ]
    base_counts = dict.fromkeys(
        ["good", "superseded", "negative", "missing", "off_calendar", "off_day"], 1
    )
    assert dict(
        collect_sorted(release.read("report"), "verdict", "n_rows")
    ) == base_counts | {"repeat": n_copies - 1}


def test_merge_crawled_series_is_idempotent(spark, tmp_path):
    readings_path = store(
        tmp_path / "log", GAUGE_READINGS_SCHEMA, series("S", [1.0, 2.0, 3.0, None, 5.0])
    )
    pages = [
        page("grid", "S", grid_html((1990, [1, "-", 4, "-"]), (1991, [7]))),
        page("grid", "S", ""),
    ]
    pages_path = store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, pages)
    output_dir = tmp_path / "out"
    report_df = readings.merge_crawled_series(
        spark, pages_path, str(output_dir), readings_path
    ).read("report")
    assert collect_sorted(report_df) == [("S", 1, 1, 2, 1, 1, 17)]
    files_before = snapshot_files(output_dir / "series")
    report_df = readings.merge_crawled_series(
        spark, pages_path, str(output_dir), readings_path
    ).read("report")
    assert collect_sorted(report_df) == [("S", 0, 1, 5, 0, 0, 17)]
    assert snapshot_files(output_dir / "series") == files_before
    assert collect_sorted(
        page_quarantine_table(spark, str(output_dir)).read(), "reason"
    ) == [("empty",)]


def test_refresh_catalog_replaces_only_crawled_basins_and_is_idempotent(
    spark, tmp_path
):
    old_catalog_path = store(
        tmp_path / "old",
        GAUGE_STATIONS_SCHEMA,
        [entry("GONE", "A"), entry("STAYS", "A"), entry("OTHER", "B", 7)],
    )
    pages = [
        page("search", None, search_html(A="a", B="b")),
        page("listing", "B", listing_html()),
    ]
    pages.append(page("listing", "A", listing_html("NEW", "STAYS")))
    pages_path = store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, pages)
    output_dir = tmp_path / "out"
    release = catalog.refresh_catalog(
        spark, pages_path, str(output_dir), old_catalog_path
    )
    assert collect_sorted(release.read("catalog"), "row_pos", "station_id") == [
        (0, "NEW"),
        (1, "STAYS"),
        (7, "OTHER"),
    ]
    changes = dict(collect_sorted(release.read("changes"), "station_id", "change_kind"))
    assert changes == {
        "GONE": "delete",
        "STAYS": "update",
        "OTHER": "untouched",
        "NEW": "insert",
    }
    files_before = snapshot_files(output_dir)
    assert (
        catalog.refresh_catalog(
            spark, pages_path, str(output_dir), old_catalog_path
        ).number
        == release.number
    )
    assert snapshot_files(output_dir) == files_before


def test_lower_ranked_duplicates_are_added_to_deny_list_once(spark, tmp_path):
    flows = [float(n % 5) for n in range(20)]
    entries = [entry("A"), entry("B", x=600100.0), entry("C", x=600200.0)]
    stations_path = store(tmp_path / "stations", GAUGE_STATIONS_SCHEMA, entries)
    readings_path = store(
        tmp_path / "log",
        GAUGE_READINGS_SCHEMA,
        series("A", flows[:15]) + series("B", flows) + series("C", flows),
    )
    manually_denied = [
        {"station_id": "C", "reason": "weir removed"},
        {"station_id": "C"},
        {"station_id": " x"},
    ]
    denied_path = store(tmp_path / "denied", DENIED_STATIONS_SCHEMA, manually_denied)
    for _ in range(2):
        release = catalog.deny_duplicates(
            spark, stations_path, readings_path, denied_path, str(tmp_path / "out")
        )
        assert collect_sorted(release.read("denied")) == [
            (" x", None),
            ("A", "duplicate of B"),
            ("C", "weir removed"),
        ]
        denied_path = release.path("denied")


def test_upsert_merges_multiple_batches_in_one_run(spark, tmp_path):
    readings_path = store(
        tmp_path / "log",
        GAUGE_READINGS_SCHEMA,
        [make_reading(f"S{day % 2}", JANUARY, day, day) for day in range(5)],
    )
    assert (
        readings.upsert_readings(
            spark, readings_path, str(tmp_path / "out"), batch_days=1
        )
        == 5
    )
    stored_df = readings.current_readings_table(spark, str(tmp_path / "out")).read()
    assert collect_sorted(stored_df, "station_id", "discharge") == [
        ("S0", 4),
        ("S1", 3),
    ]
