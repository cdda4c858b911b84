"""Tests for streaming jobs restarted between batches, with late, duplicate and synthetic malformed input."""

import time
from datetime import date, timedelta

import pytest

from gaugeflow.jobs.crawl import page_quarantine_table
from gaugeflow.schemas import (
    ARCHIVE_FILES_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
)
from gaugeflow.sources.archive import unpack_files
from gaugeflow.sources.inventory import Inventory
from gaugeflow.sources.keyed_table import KeyedTable
from gaugeflow.streaming import pages, readings
from gaugeflow.streaming.runner import TriggerConfig
from tests.builders import (
    NOON,
    snapshot_files,
    grid_html,
    listing_html,
    page,
    series,
    sheet_html,
    store,
    table,
    collect_sorted,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that writes any given rows to the landing directory and runs a stream to completion."""
    landing_dir = tmp_path / "landing"

    def write_and_process(start_stream, schema, rows: list[dict]) -> None:
        if rows:
            store(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                schema,
                rows,
            )
        start_stream(spark, str(landing_dir), out).awaitTermination()

    return write_and_process


def test_catalog_uses_highest_page_id_regardless_of_arrival_order(spark, deliver, out):
    def collect_catalog() -> list[tuple]:
        return collect_sorted(
            pages.read_catalog(spark, out),
            "basin_code",
            "row_pos",
            "station_id",
            "area",
        )

    malformed_page = page("listing", "A", "<html>", 99)
    initial_pages = [
        page("listing", "A", listing_html("S1", "S2"), 10),
        page("listing", "B", listing_html("S2"), 11),
    ]
    deliver(
        pages.stream_catalog,
        PORTAL_PAGES_SCHEMA,
        [*initial_pages, page("sheet", "S3", sheet_html(area="3"), 12), malformed_page],
    )
    assert collect_catalog() == [
        ("A", 0, "S1", None),
        ("A", 1, "S2", None),
        ("B", 0, "S2", None),
    ]
    newer_pages = [
        page("listing", "A", listing_html("S2", "S3"), 20),
        page("sheet", "S2", sheet_html(area="2"), 21),
    ]
    late_pages = [page("sheet", "S3", sheet_html(area="0"), 1), initial_pages[0]]
    deliver(
        pages.stream_catalog,
        PORTAL_PAGES_SCHEMA,
        [*newer_pages, *late_pages, malformed_page],
    )
    assert collect_catalog() == [
        ("A", 0, "S2", 2),
        ("A", 1, "S3", 3),
        ("B", 0, "S2", 2),
    ]
    assert collect_sorted(
        page_quarantine_table(spark, out).read(), "page_id", "reason"
    ) == [(99, "cut")]


def test_late_grid_page_only_adds_months_missing_from_newer_pages(spark, deliver, out):
    newer_page = page("grid", "S", grid_html((1990, ["-"])), 20)
    malformed_page = page("grid", "S", "", 30)
    deliver(
        pages.stream_discharge_pages, PORTAL_PAGES_SCHEMA, [newer_page, malformed_page]
    )
    deliver(
        pages.stream_discharge_pages,
        PORTAL_PAGES_SCHEMA,
        [page("grid", "S", grid_html((1990, [1, 2])), 10), malformed_page],
    )
    assert collect_sorted(
        pages.series_table(spark, out).read(), "page_id", "discharge"
    ) == [(10, 2), (20, None)]
    assert page_quarantine_table(spark, out).read().count() == 1


def test_fetch_health_deduplicates_redelivered_pages_after_restart(spark, deliver, out):
    initial_pages = [
        page("sheet", "S1", sheet_html()),
        page("sheet", None, ""),
        page("sheet", "S1", sheet_html(), hour=240),
    ]
    deliver(pages.stream_fetch_health, PORTAL_PAGES_SCHEMA, initial_pages)
    deliver(
        pages.stream_fetch_health,
        PORTAL_PAGES_SCHEMA,
        [*initial_pages, page("sheet", "S1", ""), page("sheet", "S2", "")],
    )
    assert [
        row[2:] for row in collect_sorted(pages.health_table(spark, out).read())
    ] == [(4, 3, 2), (1, 0, 1)]


def test_status_reverts_when_month_is_nulled_even_after_partial_batch_failure(
    spark, deliver, out, monkeypatch
):
    def read_status() -> tuple:
        return tuple(
            readings.status_table(spark, out).read().toArrow().to_pylist()[0].values()
        )

    def fail_on_status_merge(keyed_table, rows):
        if keyed_table.folder.endswith("status"):
            raise OSError("disk full")
        original_merge(keyed_table, rows)

    stale_readings = series("S", [7.0, 7.0, 7.0], day=9)
    original_merge = KeyedTable.merge
    deliver(
        readings.stream_station_status,
        GAUGE_READINGS_SCHEMA,
        series("S", [1.0, 2.0, None]) + series("S", [3.0], 1995),
    )
    assert read_status() == ("S", 3, date(1995, 1, 15), 3, NOON)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(KeyedTable, "merge", fail_on_status_merge)
        deliver(
            readings.stream_station_status,
            GAUGE_READINGS_SCHEMA,
            series("S", [None], 1995) + stale_readings,
        )
    deliver(readings.stream_station_status, GAUGE_READINGS_SCHEMA, [])
    assert read_status() == ("S", 2, date(1990, 2, 15), 2, NOON + timedelta(days=9))


@pytest.mark.parametrize(
    "chosen, used", [(None, "RocksDB"), ("HDFSBacked", "HDFSBacked")]
)
def test_status_uses_rocksdb_state_store_unless_provider_is_configured(
    spark, tmp_path, out, chosen, used
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    if chosen:
        session.conf.set(
            provider_key,
            f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider",
        )
    original_provider = session.conf.get(provider_key, None)
    log = [row for number in range(200) for row in series(f"S{number}", [1.0, 2.0])]
    store(tmp_path / "landing/0.parquet", GAUGE_READINGS_SCHEMA, log)
    readings.stream_station_status(
        session, str(tmp_path / "landing"), out
    ).awaitTermination()
    assert (
        f"{used}StateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    assert session.conf.get(provider_key, None) == original_provider
    assert (
        collect_sorted(
            readings.status_table(spark, out).read(), "n_valid", "last_discharge"
        )
        == [(2, 2)] * 200
    )
    bucket_dirs = [file.parent for file in (tmp_path / "out/years").rglob("*.parquet")]
    assert len(bucket_dirs) == len(set(bucket_dirs)) == 16


def test_series_files_are_ingested_exactly_once_across_runs(spark, tmp_path, out):
    archive_dir = tmp_path / "archive"

    def ingest_and_count_batches(**files: str) -> int:
        for station_id, text in files.items():
            (archive_dir / "OUTPUT").mkdir(parents=True, exist_ok=True)
            (archive_dir / f"OUTPUT/{station_id}.csv").write_text(text)
        stream = readings.stream_series_files(
            spark, str(archive_dir), out, TriggerConfig(batch_bytes=1)
        )
        stream.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in stream.recentProgress)

    assert ingest_and_count_batches() == 0
    assert (
        ingest_and_count_batches(
            S1=";0\n15/01/1990;1\nbad\n", S2=";0\n15/01/1990;2\n15/01/1990;\n"
        )
        == 2
    )
    assert ingest_and_count_batches(S3=";0\n15/01/1990;3\n") == 1
    files_before = snapshot_files(tmp_path / "out/lines")
    assert ingest_and_count_batches() == 0
    assert snapshot_files(tmp_path / "out/lines") == files_before
    assert collect_sorted(
        readings.read_ingested_readings(spark, out), "source_file", "discharge"
    ) == [
        ("OUTPUT/S1.csv", 1),
        ("OUTPUT/S2.csv", None),
        ("OUTPUT/S3.csv", 3),
    ]
    assert collect_sorted(readings.read_quarantined_lines(spark, out)) == [
        ("OUTPUT/S1.csv", 3, "field_count", "bad")
    ]


def test_running_stream_ingests_new_files_and_lists_directory_only_for_untracked_files(
    spark, tmp_path, out, monkeypatch
):
    def spy_walk(inventory):
        walk_calls.append(inventory)
        return original_walk(inventory)

    def wait_for_readings(n_readings: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not stream.recentProgress
            or readings.read_ingested_readings(spark, out).count() < n_readings
        ):
            assert not stream.awaitTermination(0.1) and time.monotonic() < deadline

    walk_calls = []
    original_walk = Inventory._walk
    archive_dir = tmp_path / "archive"
    monkeypatch.setattr(Inventory, "_walk", spy_walk)
    initial_file = {"file_path": "OUTPUT/S0.csv", "file_text": ";0\n15/01/1990;0\n"}
    unpack_files(table(spark, ARCHIVE_FILES_SCHEMA, [initial_file]), str(archive_dir))
    stream = readings.stream_series_files(
        spark, str(archive_dir), out, TriggerConfig(every="100 milliseconds")
    )
    try:
        wait_for_readings(1)
        assert walk_calls == []
        for number in (1, 2):
            (tmp_path / "draft").write_text(f";0\n15/01/1990;{number}\n")
            (tmp_path / "draft").rename(archive_dir / f"OUTPUT/S{number}.csv")
            wait_for_readings(number + 1)
        assert len(walk_calls) == 2 and [
            query.id for query in spark.streams.active
        ] == [stream.id]
        Inventory(spark, str(archive_dir), "OUTPUT").take_stock()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted(readings.read_ingested_readings(spark, out), "discharge") == [
        (0,),
        (1,),
        (2,),
    ]
