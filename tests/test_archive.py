"""Tests for the CSV archive. All files, including the corrupt ones, are synthetic test data."""

import math
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.delimited import split_records
from gaugeflow.functions.paths import SERIES_FILES
from gaugeflow.jobs import archive as jobs
from gaugeflow.jobs.crawl import build_discharge
from gaugeflow.operators.crawl import damaged_files, file_inventory, pending_work
from gaugeflow.operators.pages import parse_pages
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import (
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
    TEXT,
    record,
)
from gaugeflow.sources import archive
from gaugeflow.sources.byte_ranges import read_in_ranges
from gaugeflow.sources.inventory import Inventory
from gaugeflow.sources.tables import InputError
from gaugeflow.streaming.readings import read_ingested_readings, stream_series_files
from tests.builders import (
    entry,
    snapshot_files,
    grid_html,
    page,
    make_reading,
    store,
    table,
    collect_sorted,
)

HEADER = ";name;lon;lat;x;y;river;altitude;area;country;dispo"
TRAILING_FIELDS = "2.5;46.5;1;2;Le Ru;nan;12,5;FR;"

FILES = {
    "META/BASSIN_A.csv": f'{HEADER}\r\nS1;"a;""b""\r\nc";{TRAILING_FIELDS}\r\n\r\nshort;1\r\n;no id;{TRAILING_FIELDS}\r\nS2; x ;{TRAILING_FIELDS}',
    "META/BASSIN_B.csv": f'{HEADER}\nS1;;{TRAILING_FIELDS}\nS1;5" pipe;{TRAILING_FIELDS}\nS3;x;{TRAILING_FIELDS}"cut',
    "META/BASSIN_C.csv": "",
    "META/BASSIN_D.csv.tmp": f"{HEADER}\nS9;x;{TRAILING_FIELDS}\n",
    "OUTPUT/S1.csv": (
        ";0\r\n15/02/1990;2\r\n15/01/1990;1\r\n\r\n15/02/1990;\r\n31/02/1990;3\r\n15/03/1990;4;x\r\n01/04/1700;-5"
    ),
    "OUTPUT/S2.csv": ";0\n",
    "OUTPUT/S3.csv": ";0\n15/01/1990;12,4\n",
    "OUTPUT/S4.csv": ";0\n1990-01-15;1\n",
    "OUTPUT/old/S6.csv": ";0\n15/01/1990;1\n",
    "OUTPUT/run=2/S7.csv": ";0\n15/01/1990;1\n",
    "OUTPUT/S5.csv.tmp": ";0\n15/01/1990;1\n",
}


@pytest.fixture
def folder(tmp_path) -> Path:
    for name, text in FILES.items():
        path = tmp_path / "the archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "the archive"


def test_catalog_load_preserves_row_positions_and_quarantines_malformed_records(
    spark, folder, tmp_path
):
    release = jobs.load_catalog_files(spark, str(folder), str(tmp_path / "out"))
    assert collect_sorted(
        release.read("catalog"),
        "basin_code",
        "row_pos",
        "station_id",
        "name",
        "lon",
        "area",
        "dispo",
    ) == [
        ("A", 0, "S1", 'a;"b"\r\nc', 2.5, None, None),
        ("A", 3, "S2", " x ", 2.5, None, None),
        ("B", 0, "S1", None, 2.5, None, None),
        ("B", 1, "S1", '5" pipe', 2.5, None, None),
    ]
    assert collect_sorted(
        release.read("quarantine"), "file_path", "row_pos", "reason"
    ) == [
        ("META/BASSIN_A.csv", 1, "field_count"),
        ("META/BASSIN_A.csv", 2, "no_station_id"),
        ("META/BASSIN_B.csv", 2, "open_quote"),
    ]


def test_series_load_keeps_last_line_per_date_and_quarantines_malformed_lines(
    spark, folder, tmp_path
):
    release = jobs.load_series_files(spark, str(folder), str(tmp_path / "out"))
    assert collect_sorted(release.read("readings")) == [
        ("S1", date(1700, 4, 1), -5),
        ("S1", date(1990, 1, 15), 1),
        ("S1", date(1990, 2, 15), None),
        ("S3", date(1990, 1, 15), None),
    ]
    assert collect_sorted(release.read("quarantine")) == [
        ("OUTPUT/S1.csv", 6, "bad_date", "31/02/1990;3"),
        ("OUTPUT/S1.csv", 7, "field_count", "15/03/1990;4;x"),
        ("OUTPUT/S4.csv", 2, "bad_date", "1990-01-15;1"),
    ]


def test_finds_damaged_files_without_modifying_archive(spark, folder, tmp_path):
    snapshot_before = snapshot_files(folder)
    assert collect_sorted(
        jobs.find_damaged_files(spark, str(folder), str(tmp_path / "out")).read("redo")
    ) == [
        ("META/BASSIN_A.csv", "cut", 2, 2),
        ("META/BASSIN_B.csv", "cut", 2, 1),
        ("META/BASSIN_C.csv", "empty", 0, 0),
        ("OUTPUT/S1.csv", "cut", 4, 2),
        ("OUTPUT/S2.csv", "header_only", 0, 0),
        ("OUTPUT/S4.csv", "bad_records", 0, 1),
    ]
    assert snapshot_files(folder) == snapshot_before


@pytest.mark.parametrize("audit", [damaged_files, file_inventory])
def test_byte_range_audit_matches_whole_file_audit_at_every_truncation_point(
    spark, folder, audit
):
    for name in ("META/BASSIN_A.csv", "OUTPUT/S1.csv"):
        content = FILES[name].encode()
        for length in range(len(content)):
            (folder / name.replace(".csv", f"-{length}.csv")).write_bytes(
                content[:length]
            )
    whole_files_df = archive.read_archive(spark, str(folder))
    byte_ranges_df = archive.read_archive(spark, str(folder), part_bytes=11)
    assert (
        byte_ranges_df.filter(
            "file_path = 'META/BASSIN_A.csv' AND file_text != ''"
        ).count()
        > 4
    )
    assert collect_sorted(audit(byte_ranges_df)) == collect_sorted(
        audit(whole_files_df)
    )


def test_finds_pending_work_without_listing_series_directory(
    spark, folder, tmp_path, monkeypatch
):
    def walk_catalog_only(inventory):
        assert inventory.directory == "META"
        return original_walk(inventory)

    original_walk = Inventory._walk
    monkeypatch.setattr(Inventory, "_walk", walk_catalog_only)
    (folder / "META/BASSIN_E.csv").write_text(
        f"{HEADER}\nS5;x;{TRAILING_FIELDS}\nS6;x;{TRAILING_FIELDS}\nS5;again;{TRAILING_FIELDS}\n"
    )
    search_html = '<html><select name="bassin_hydrographique"><option value="C">c</option><option value="D">d</option>'
    fetched_pages = [
        page("search", None, f"{search_html}</select></html>"),
        page("grid", "S5", grid_html()),
    ]
    pages_path = store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, fetched_pages)
    release = jobs.find_pending_work(
        spark, str(folder), pages_path, str(tmp_path / "out")
    )
    assert collect_sorted(release.read("pending")) == [
        ("basin", "D", False),
        ("station", "S5", True),
        ("station", "S6", False),
    ]


def test_catalog_audit_reports_duplicates_multiplicities_and_station_lookup(
    spark, folder, tmp_path
):
    release = jobs.audit_catalog_files(
        spark, str(folder), str(tmp_path / "out"), locate="S2"
    )
    assert collect_sorted(release.read("duplicates")) == [("S1", 3, 0, ["A", "B"])]
    assert collect_sorted(release.read("multiplicities")) == [
        (1, 1, "S2"),
        (3, 1, "S1"),
    ]
    assert collect_sorted(release.read("located")) == [("A", 3, "S2")]


def test_missing_archive_folder_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError):
        jobs.load_catalog_files(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_export_round_trips_and_is_idempotent(spark, tmp_path):
    entries = [
        entry("S1", "A", 0, name=' "Quoted"; \r\nand é\t', area=1e-7),
        entry(".._odd:%2Fcode", "A", 1, lon=0.1 + 0.2, area=None),
        entry("_hidden", "B%25", 0, river="\n"),
    ]
    readings = [
        make_reading("S1", date(1990, 2, 15), 1.0),
        make_reading("S1", date(1990, 2, 15), math.nan),
        make_reading("S1", date(1990, 2, 1), 0.5),
        make_reading("S1", date(1805, 1, 15), -3.61),
        make_reading(".._odd:%2Fcode", date(2000, 1, 15), 7.0),
        make_reading("uncatalogued", date(2000, 1, 15), 7.0),
    ]
    input_paths = store(tmp_path / "stations", GAUGE_STATIONS_SCHEMA, entries), store(
        tmp_path / "log", GAUGE_READINGS_SCHEMA, readings
    )
    output_dir = tmp_path / "out"
    assert jobs.export_archive(spark, *input_paths, str(output_dir)) == 5
    assert (
        output_dir / "OUTPUT/S1.csv"
    ).read_text() == ";0\n15/01/1805;-3.61\n01/02/1990;0.5\n15/02/1990;\n"
    catalog_df = archive.scan_station_catalog(spark, str(output_dir)).orderBy(
        "basin_code", "row_pos"
    )
    assert [row.asDict() for row in catalog_df.collect()] == entries
    assert set(
        collect_sorted(archive.scan_discharge(spark, str(output_dir)), "station_id")
    ) == {("S1",), (".._odd:%2Fcode",)}
    snapshot_before = snapshot_files(output_dir)
    assert jobs.export_archive(spark, *input_paths, str(output_dir)) == 0
    assert snapshot_files(output_dir) == snapshot_before


def test_jobs_preserve_special_characters_in_codes_and_quarantine_invalid_codes(
    spark, tmp_path
):
    codes = [".K3", "K%254", "K:2", "_K2"]
    reading_date = date(1990, 1, 15)
    output_dir = tmp_path / "out/archive"
    stations_path = store(
        tmp_path / "stations",
        GAUGE_STATIONS_SCHEMA,
        [entry(code, "A%25") for code in [*codes, "../../up"]],
    )
    readings_path = store(
        tmp_path / "log",
        GAUGE_READINGS_SCHEMA,
        [make_reading(code, reading_date, 1.0) for code in [*codes, "../../up"]],
    )
    jobs.export_archive(spark, stations_path, readings_path, str(output_dir))
    written_paths = {
        str(path.relative_to(output_dir)) for path in tmp_path.rglob("*.csv")
    }
    assert written_paths == {
        "META/BASSIN_A%25.csv",
        *(f"OUTPUT/{code}.csv" for code in codes),
    }
    assert collect_sorted(
        archive.invalid_codes_table(spark, str(output_dir)).read()
    ) == [("OUTPUT", "../../up")]

    expected_readings = [(code, reading_date, 1.0) for code in codes]
    assert (
        collect_sorted(
            jobs.load_series_files(
                spark, str(output_dir), str(tmp_path / "loaded")
            ).read("readings")
        )
        == expected_readings
    )
    stream_series_files(
        spark, str(output_dir), str(tmp_path / "streamed")
    ).awaitTermination()
    assert (
        collect_sorted(
            read_ingested_readings(spark, str(tmp_path / "streamed")).drop(
                "source_file"
            )
        )
        == expected_readings
    )

    grid_pages = [page("grid", code, grid_html((2000, [2]))) for code in codes]
    pending_df = pending_work(
        parse_pages(table(spark, PORTAL_PAGES_SCHEMA, grid_pages)),
        archive.read_archive(spark, str(output_dir)),
    )
    assert collect_sorted(pending_df) == [("station", "../../up", False)]
    assert (
        build_discharge(
            spark,
            str(output_dir),
            store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, grid_pages),
            str(output_dir),
        )
        == 0
    )


def test_large_basin_file_is_parsed_across_partitions_preserving_row_positions(
    strained, tmp_path
):
    (tmp_path / "META").mkdir()
    csv_body = "".join(
        f'S{i};"two\nlines";{TRAILING_FIELDS}\n' + "\r\n" * (i % 3) for i in range(2000)
    )
    (tmp_path / "META/BASSIN_A.csv").write_text(f"{HEADER}\n{csv_body}")
    parsed_df = archive.read_catalog_records(strained, str(tmp_path), part_bytes=1000)
    rows = collect_sorted(
        parsed_df, "row_pos", "station_id", "name", F.spark_partition_id()
    )
    assert [row[:3] for row in rows] == [
        (i, f"S{i}", "two\nlines") for i in range(2000)
    ]
    assert len({row[3] for row in rows}) == 4


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_byte_range_records_match_whole_file_records_for_random_text(
    spark, tmp_path, part_bytes
):
    rng = random.Random(0)
    texts = {
        f"all/{n}": "".join(rng.choices('a_;""\n\n\r', k=rng.randrange(40)))
        for n in range(1500)
    }
    (tmp_path / "all").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())

    def collect_records(parts_df) -> list[tuple]:
        records_df = parts_df.select("*", F.posexplode(split_records("file_text")))
        return collect_sorted(records_df, "file_path", F.expr("position + pos"), "col")

    whole_files_df = create_literal_df(
        spark, texts.items(), record(file_path=TEXT, file_text=TEXT)
    ).withColumn("position", F.lit(0))
    files_df = Inventory(spark, str(tmp_path), "all").listing().files
    assert collect_records(
        read_in_ranges(files_df, str(tmp_path), part_bytes, has_quoting=True)
    ) == collect_records(whole_files_df)


def test_byte_range_series_lines_match_whole_file_lines(spark, folder):
    listing = archive.list_family_files(spark, str(folder), SERIES_FILES)
    whole_files_df, byte_ranges_df = (
        archive.read_series_lines(listing, str(folder), part_bytes)
        for part_bytes in (1000, 18)
    )
    assert byte_ranges_df.dtypes == whole_files_df.dtypes and collect_sorted(
        byte_ranges_df
    ) == collect_sorted(whole_files_df)


@pytest.mark.parametrize("part_bytes", [1000, 10])
def test_station_filter_prunes_other_files(spark, folder, part_bytes):
    lines_df = archive.read_series_lines(
        archive.list_family_files(spark, str(folder), SERIES_FILES),
        str(folder),
        part_bytes,
    )
    readings_df = archive.select_valid_readings(lines_df)
    for code in ("S1", "S2", "S4"):
        (folder / f"OUTPUT/{code}.csv").unlink()
    assert collect_sorted(readings_df.filter("station_id = 'S3'")) == [
        ("S3", date(1990, 1, 15), None)
    ]
    with pytest.raises(Exception, match="FileNotFoundError"):
        readings_df.collect()


def test_range_sorted_write_of_large_basin_is_byte_identical(spark, strained, tmp_path):
    entries = [
        entry(f"S{n}", "AAAB"[n % 4], -n * n, name=f'é;"{n}"\n') for n in range(120)
    ] + [entry("S", "C")]
    for session, name in ((spark, "whole"), (strained, "ranged")):
        stations_df = table(session, GAUGE_STATIONS_SCHEMA, entries).repartition(3)
        assert (
            archive.write_station_catalog(
                stations_df.select("basin_code").distinct(),
                stations_df,
                str(tmp_path / name),
            )
            == 3
        )
    whole_snapshot, ranged_snapshot = (
        snapshot_files(tmp_path / name / "META") for name in ("whole", "ranged")
    )
    assert {name: file[0] for name, file in ranged_snapshot.items()} == {
        name: file[0] for name, file in whole_snapshot.items()
    }
    assert (
        Inventory(spark, str(tmp_path / "ranged"), "META").listing().files.count() == 3
    )
