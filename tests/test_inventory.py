"""Tests for the archive file inventory. All pages and files are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.jobs.archive import take_stock
from gaugeflow.jobs.crawl import build_discharge
from gaugeflow.relational.rows import create_literal_df
from gaugeflow.schemas import (
    GAUGE_STATIONS_SCHEMA,
    INT,
    PORTAL_PAGES_SCHEMA,
    TEXT,
    record,
)
from gaugeflow.sources import filesystem
from gaugeflow.sources.inventory import Inventory
from gaugeflow.sources.text_files import write_text_files
from tests.builders import entry, grid_html, page, store, collect_sorted


@pytest.fixture
def inventory(spark, tmp_path) -> Inventory:
    return Inventory(spark, str(tmp_path / "out"), "OUTPUT")


@pytest.fixture(params=["mounted", "object store"])
def either_store(request, monkeypatch) -> None:
    """Run on a mounted filesystem and on a simulated object store, whose directories have no modification time."""
    if request.param == "object store":
        monkeypatch.setattr(
            filesystem,
            "directory_stamp",
            lambda _, path: 0 if os.path.exists(path) else None,
        )


def write(inventory: Inventory, *names: str) -> int:
    rows = [(f"OUTPUT/{name}", 0, name) for name in names]
    df = create_literal_df(
        inventory.spark, rows, record(file_path=TEXT, position=INT, text=TEXT)
    )
    return write_text_files(df, inventory.folder, ["OUTPUT"])


def list_file_names(inventory: Inventory) -> list[str]:
    return [
        path.removeprefix("OUTPUT/")
        for path, _ in collect_sorted(inventory.listing().files)
    ]


def fail_if_called(monkeypatch, method_name: str) -> None:
    monkeypatch.setattr(
        Inventory, method_name, lambda *_: pytest.fail(f"{method_name} was called")
    )


def test_writes_update_inventory_and_avoid_directory_scans_and_file_lookups(
    inventory, either_store, monkeypatch
):
    for method_name in ("_walk", "_look_up"):
        fail_if_called(monkeypatch, method_name)
    assert (write(inventory, "a", "bb"), write(inventory, "bb", "ccc", "deeper/d")) == (
        2,
        2,
    )
    listing = inventory.listing()
    assert (collect_sorted(listing.files), listing.largest) == (
        [("OUTPUT/a", 1), ("OUTPUT/bb", 2), ("OUTPUT/ccc", 3)],
        3,
    )
    requested_df = create_literal_df(
        inventory.spark,
        [["OUTPUT/a"], ["OUTPUT/a"], ["OUTPUT/x"]],
        record(file_path=TEXT),
    )
    assert collect_sorted(inventory.locate(requested_df).files) == [("OUTPUT/a", 1)]


def test_interruption_between_file_write_and_inventory_update_loses_no_files(
    spark, inventory, either_store, tmp_path
):
    write(inventory, "S0.csv")
    with pytest.raises(KeyboardInterrupt), inventory.recording() as recorder:
        recorder.unseal()
        (tmp_path / "out/OUTPUT/S1.csv").write_text("written just before the stop")
        raise KeyboardInterrupt
    assert not inventory.is_sealed() and list_file_names(inventory) == [
        "S0.csv",
        "S1.csv",
    ]

    codes = ["S0", "S1", "S2"]
    catalog_path = store(
        tmp_path / "catalog", GAUGE_STATIONS_SCHEMA, list(map(entry, codes))
    )
    pages_path = store(
        tmp_path / "pages",
        PORTAL_PAGES_SCHEMA,
        [page("grid", code, grid_html()) for code in codes],
    )
    assert build_discharge(spark, catalog_path, pages_path, inventory.folder) == 1
    assert list_file_names(inventory) == ["S0.csv", "S1.csv", "S2.csv"]
    take_stock(spark, inventory.folder)
    assert inventory.is_sealed() and list_file_names(inventory) == [
        "S0.csv",
        "S1.csv",
        "S2.csv",
    ]


def test_external_file_changes_are_detected_and_next_write_reseals_inventory(
    inventory, tmp_path
):
    write(inventory, "kept", "removed")
    (tmp_path / "out/OUTPUT/removed").rename(tmp_path / "out/OUTPUT/added")
    assert not inventory.is_sealed() and list_file_names(inventory) == ["added", "kept"]
    write(inventory, "new")
    assert inventory.is_sealed() and list_file_names(inventory) == [
        "added",
        "kept",
        "new",
    ]


def test_untracked_directory_is_scanned_in_parallel_and_locate_skips_the_scan(
    inventory, tmp_path, monkeypatch
):
    (tmp_path / "out/OUTPUT").mkdir(parents=True)
    for number in range(50):
        (tmp_path / f"out/OUTPUT/{number}").touch()
    assert len(set(collect_sorted(inventory._walk(), F.spark_partition_id()))) > 1
    fail_if_called(monkeypatch, "_walk")
    requested_df = inventory.spark.range(40, 60).selectExpr(
        "'OUTPUT/' || id AS file_path"
    )
    assert inventory.locate(requested_df).files.count() == 10
