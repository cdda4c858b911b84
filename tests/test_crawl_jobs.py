"""Tests for the jobs that convert crawled pages to files. All pages, including malformed ones, are synthetic."""

from gaugeflow.jobs import crawl
from gaugeflow.schemas import GAUGE_STATIONS_SCHEMA, PORTAL_PAGES_SCHEMA
from tests.builders import (
    entry,
    snapshot_files,
    grid_html,
    listing_html,
    page,
    search_html,
    sheet_html,
    store,
    collect_sorted,
)


def test_build_catalog_writes_only_pending_basins_and_is_idempotent(spark, tmp_path):
    pages = [
        page("search", None, search_html(A="Alps", B="Empty", C="Done", D="Broken")),
        page("listing", "A", listing_html(("S1", ' a;"b"\n', ""), "S2")),
        page("listing", "B", listing_html()),
        page("listing", "C", listing_html("S3")),
        page("listing", "D", "<html>"),
        page("listing", "not offered", listing_html("S4")),
        page("sheet", "S1", sheet_html()),
    ]
    pages_path = store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, pages * 2)
    output_dir = tmp_path / "out"
    (output_dir / "META").mkdir(parents=True)
    (output_dir / "META/BASSIN_C.csv").write_text("")
    (output_dir / "META/BASSIN_A.csv.tmp").write_text("half written")
    assert crawl.build_catalog(spark, pages_path, str(output_dir)) == 2
    assert collect_sorted(
        crawl.read_labelled_catalog(spark, str(output_dir)),
        "basin_name",
        "row_pos",
        "name",
        "area",
        "dispo",
    ) == [
        ("Alps", 0, ' a;"b"\n', 1250, None),
        ("Alps", 1, "Le Ru à Évry", None, "disponible"),
    ]
    assert [
        (output_dir / f"META/BASSIN_{code}.csv").read_text().count("\n")
        for code in "BC"
    ] == [1, 0]
    quarantined_df = crawl.page_quarantine_table(spark, str(output_dir)).read()
    assert collect_sorted(quarantined_df, "page_key", "html", "reason") == [
        ("D", "<html>", "cut")
    ]
    files_before = snapshot_files(output_dir)
    assert crawl.build_catalog(spark, pages_path, str(output_dir)) == 0
    assert snapshot_files(output_dir) == files_before


def test_build_discharge_adds_late_arriving_stations_without_overwriting_existing_files(
    spark, tmp_path
):
    catalog_path = store(
        tmp_path / "catalog",
        GAUGE_STATIONS_SCHEMA,
        [entry(code) for code in ("S1", "S1", "S2", "S3")],
    )
    pages = [
        page("grid", "S1", grid_html((1980, [9]))),
        page("grid", "S1", grid_html((1991, [2.5, "-"]), (1000, [1]))),
        page("grid", "S2", grid_html()),
        page("grid", "S3", None),
        page("grid", "uncatalogued", grid_html((1990, [1]))),
    ]
    output_dir = tmp_path / "out"
    assert (
        crawl.build_discharge(
            spark,
            catalog_path,
            store(tmp_path / "first", PORTAL_PAGES_SCHEMA, pages),
            str(output_dir),
        )
        == 2
    )
    pages += [
        page("grid", code, grid_html((2000, [4]))) for code in ("S1", "S2", "S3")
    ] + [page("grid", "S1", "<")]
    pages_path = store(tmp_path / "second", PORTAL_PAGES_SCHEMA, pages)
    assert crawl.build_discharge(spark, catalog_path, pages_path, str(output_dir)) == 1
    assert {
        path.name: path.read_text() for path in (output_dir / "OUTPUT").iterdir()
    } == {
        "S1.csv": ";0\n15/01/1000;1.0\n15/01/1991;2.5\n15/02/1991;\n",
        "S2.csv": ";0\n",
        "S3.csv": ";0\n15/01/2000;4.0\n",
    }
    quarantined_df = crawl.page_quarantine_table(spark, str(output_dir)).read()
    assert collect_sorted(quarantined_df, "page_key", "reason") == [
        ("S1", "cut"),
        ("S3", "empty"),
    ]
    files_before = snapshot_files(output_dir)
    assert crawl.build_discharge(spark, catalog_path, pages_path, str(output_dir)) == 0
    assert snapshot_files(output_dir) == files_before


def test_only_pages_without_a_readable_fetch_are_marked_for_refetch(spark, tmp_path):
    pages = [
        page("search", None, ""),
        page("search", None, search_html()),
        page("sheet", "S", sheet_html()),
    ]
    pages += [page("grid", "S", None), page("grid", "S", "<html>")]
    release = crawl.reject_pages(
        spark,
        store(tmp_path / "pages", PORTAL_PAGES_SCHEMA, pages * 2),
        str(tmp_path / "out"),
    )
    assert collect_sorted(release.read("rejected"), "kind", "html", "has_readable") == [
        ("grid", None, False),
        ("grid", "<html>", False),
        ("search", "", True),
    ]
    assert collect_sorted(release.read("refetch")) == [("grid", "S", 2, "cut")]
