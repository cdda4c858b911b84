"""Tests for extracts, quality flags and reservoir sizing. All files and series, including invalid ones, are synthetic."""

from datetime import date

import pytest

from gaugeflow import cli
from gaugeflow.jobs.deliveries import publish_quality_flags
from gaugeflow.operators.reservoirs import reservoir_storage_yield
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from gaugeflow.sources import text_files
from gaugeflow.sources.releases import open_release
from tests.builders import entry, month, series, store, collect_sorted, make_year_rows


def test_extract_reads_only_requested_files_and_reports_undelivered_stations(
    spark, tmp_path, monkeypatch
):
    def spy_read_text_files(paths, folder):
        read_paths.extend(path for path, in collect_sorted(paths, "file_path"))
        return read_text_files(paths, folder)

    areas = {"FULL": 60, "BLANK": 60, "LOST": 60, "SMALL": 50, "UNASKED": 60}
    files = {
        "META/BASSIN_A.csv": "header\n"
        + "".join(f"{code};;;;;;;;{area};;\n" for code, area in areas.items()),
        "OUTPUT/BLANK.csv": ";0\n15/01/1990;1\n15/01/1990;\n",
        "OUTPUT/LOST.csv.tmp": ";0\n15/01/1990;1\n",
        **{
            f"OUTPUT/{code}.csv": ";0\n01/01/1700;-2\n"
            for code in ("FULL", "SMALL", "UNASKED")
        },
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    read_paths = []
    read_text_files = text_files.read_text_files
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(text_files, "read_text_files", spy_read_text_files)
    filter_args = "--min-area 50 --codes FULL BLANK LOST SMALL".split()
    cli.main(
        [
            "extract-wanted-series",
            "--archive-folder",
            str(tmp_path),
            "--folder",
            output_dir,
            *filter_args,
        ]
    )
    release = open_release(spark, output_dir)
    assert read_paths == ["META/BASSIN_A.csv", "OUTPUT/BLANK.csv", "OUTPUT/FULL.csv"]
    assert collect_sorted(release.read("series")) == [
        ("BLANK", date(1990, 1, 15), None),
        ("FULL", date(1700, 1, 1), -2),
    ]
    assert collect_sorted(release.read("undelivered"), "station_id", "outcome") == [
        ("BLANK", "no_data"),
        ("LOST", "no_file"),
    ]


def test_quality_checks_pass_regional_floods_and_flag_isolated_anomalies(
    strained, tmp_path
):
    flows = {f"S{n:02}": [1 + n + step / 100 for step in range(60)] for n in range(12)}
    for values in flows.values():
        values[5] *= 20
    flows["S00"][30] *= 20
    flows["S01"][10:14] = [2.5] * 4
    flows["S02"][20:25] = [0.0, 0.0, 0.0, 0.0, -1.0]
    entries = [entry(code, lon=None if code == "S03" else 2.5) for code in flows]
    reading_rows = [
        row
        for code, values in (flows | {"uncatalogued": flows["S04"]}).items()
        for row in series(code, values)
    ]
    paths = store(tmp_path / "stations", GAUGE_STATIONS_SCHEMA, entries), store(
        tmp_path / "log", GAUGE_READINGS_SCHEMA, reading_rows
    )
    denied_path = store(tmp_path / "denied", DENIED_STATIONS_SCHEMA, [])
    release = publish_quality_flags(
        strained, *paths, denied_path, str(tmp_path / "out")
    )
    anomalies = {
        "S00": ("spike", [30]),
        "S01": ("stuck", range(10, 14)),
        "S02": ("negative", [24]),
    }
    anomalies |= {"S03": ("spike", [5]), "S04": ("copied", range(60))}
    expected = [
        (code, month(1990, step), flag)
        for code, (flag, steps) in anomalies.items()
        for step in steps
    ]
    assert (
        collect_sorted(
            release.read("flags").filter("flag != 'passed'"),
            "station_id",
            "obs_date",
            "flag",
        )
        == expected
    )
    assert release.read("cleaned").count() == 12 * 60 - len(expected)


def test_storage_uses_earliest_max_deficit_and_deficit_resets_at_gaps(spark):
    dry_spring = [12.0, 12.0, 0.0, 0.0, *[12.0] * 8]
    flows = {
        "twice": dry_spring * 2,
        "broken": [0.0, -1.0, 0.0, *[12.0] * 10],
        "steady": [10.0] * 12,
        "short": [1.0],
    }
    storage_df = reservoir_storage_yield(
        make_year_rows(spark, flows), (50,), min_values=12
    )
    assert collect_sorted(
        storage_df,
        "station_id",
        "draft",
        "storage_m3",
        "critical_start",
        "critical_end",
    ) == [
        ("broken", 5, pytest.approx(5 * 31 * 86_400), month(1990, 0), month(1990, 0)),
        ("steady", 5, 0, None, None),
        ("twice", 5, pytest.approx(5 * 61 * 86_400), month(1990, 2), month(1990, 3)),
    ]
