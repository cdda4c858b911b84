"""Tests for the repair jobs. The corrupt files, pages and coordinates are synthetic."""

import math

import pytest

from gaugeflow.functions.paths import CATALOG_FILES
from gaugeflow.functions.projection import with_lon_lat
from gaugeflow.jobs import repairs
from gaugeflow.jobs.crawl import page_quarantine_table
from gaugeflow.operators.coordinates import relocate_other_projection
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
)
from gaugeflow.sources.tables import InputError, read_validated_table
from tests import builders
from tests.builders import entry, snapshot_files, page, series, store, collect_sorted


def test_corrupt_files_are_rebuilt_or_skipped_and_valid_files_are_copied_unchanged(
    spark, tmp_path
):
    header = CATALOG_FILES.header.encode()
    old_files = {
        "META/BASSIN_A.csv": header + b"\nGONE;n;;;;;r;;5;FR;\nS1;cu",
        "META/BASSIN_B.csv": header + b"\r\nS2;caf\xe9;;;;;r;;7;FR;\r\n",
        "META/BASSIN_UNOFFERED.csv": b"",
        "OUTPUT/_S1.csv": b";0\n15/01/1990;9\nbad\n",
        "OUTPUT/S2.csv": b";0\n",
        "OUTPUT/S3.csv.tmp": b";0\n",
    }
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    for name, content in old_files.items():
        (old_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (old_dir / name).write_bytes(content)
    pages = [
        page("search", None, builders.search_html(A="a", B="b"), 1),
        page("listing", "A", builders.listing_html("S1", "S4"), 2),
        page("listing", "B", builders.listing_html("S5"), 3),
        page("listing", "UNOFFERED", builders.listing_html("S6"), 4),
        page("sheet", "S1", builders.sheet_html(), 5),
        page("grid", "_S1", builders.grid_html((1991, [1.5, "-"])), 6),
        page("grid", "S2", "<html>", 7),
    ]
    pages_path = store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, pages)
    initial_snapshot = snapshot_files(old_dir)
    for _ in range(2):
        release = repairs.redo_damaged_files(
            spark, str(old_dir), pages_path, str(new_dir)
        )
        assert collect_sorted(release.read("report")) == [
            ("META/BASSIN_A.csv", "cut", "rebuilt", 2, 1, 2, 1250),
            ("META/BASSIN_B.csv", None, "copied", None, 1, 1, 7),
            ("META/BASSIN_UNOFFERED.csv", "empty", "pending", None, 0, 0, None),
            ("OUTPUT/S2.csv", "header_only", "pending", None, 0, 0, None),
            ("OUTPUT/_S1.csv", "bad_records", "rebuilt", 6, 1, 2, 1.5),
        ]
    assert collect_sorted(release.read("refetch"), "file_path") == [
        ("META/BASSIN_UNOFFERED.csv",),
        ("OUTPUT/S2.csv",),
    ]
    assert {path.name for path in new_dir.rglob("*.csv*")} == {
        "BASSIN_A.csv",
        "BASSIN_B.csv",
        "_S1.csv",
    }
    assert (new_dir / "META/BASSIN_B.csv").read_bytes() == old_files[
        "META/BASSIN_B.csv"
    ]
    assert collect_sorted(
        page_quarantine_table(spark, str(new_dir)).read(), "page_id"
    ) == [(7,)]
    with pytest.raises(InputError):
        repairs.redo_damaged_files(spark, str(old_dir), pages_path, f"{old_dir}/")
    assert snapshot_files(old_dir) == initial_snapshot


def test_repair_catalog_fixes_only_wrong_projection_coordinates_and_is_idempotent(
    spark, tmp_path
):
    entries = [
        entry("S", row_pos=0, x=7e5, y=66e5, lon=8.0, lat=82.0),
        entry("S", row_pos=1, x=7400449.0, lon=68.0),
        entry("S", row_pos=2, x=0.0, lat=60.0),
        entry("S", row_pos=3, lon=math.nan),
        entry("S", row_pos=4),
    ]
    input_paths = (
        store(tmp_path / "stations", GAUGE_STATIONS_SCHEMA, entries),
        store(tmp_path / "log", GAUGE_READINGS_SCHEMA, series("S", [1.0])),
        store(tmp_path / "denied", DENIED_STATIONS_SCHEMA, []),
    )
    release = repairs.repair_catalog(spark, *input_paths, str(tmp_path / "out"))
    assert collect_sorted(
        release.read("catalog"),
        "row_pos",
        "position_flag",
        "lon",
        "old_y",
        "old_status",
        "new_status",
    ) == [
        (0, "relocated", pytest.approx(3), 66e5, "bad_location", "kept"),
        (1, "proposal", 68, None, "bad_location", "bad_location"),
        (2, "out_of_bounds", 2.5, None, "bad_location", "bad_location"),
        (3, "missing", None, None, "kept", "kept"),
        (4, "unchanged", 2.5, None, "kept", "kept"),
    ]
    [relocated] = with_lon_lat(
        release.read("repairs"), target=("from_x", "from_y")
    ).collect()
    assert (relocated.old_lat, relocated.from_x, relocated.from_y) == pytest.approx(
        (82, 3, 46.5), abs=1e-7
    )
    assert (1, 740449) in collect_sorted(release.read("proposals"), "row_pos", "new_x")
    assert relocate_other_projection(
        read_validated_table(spark, release.path("catalog"), GAUGE_STATIONS_SCHEMA)
    ).isEmpty()
