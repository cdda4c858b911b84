import math
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeflow import Bounds, Calendar, DatasetConfig, schemas
from gaugeflow.jobs import dataset, full_run, merging
from gaugeflow.jobs.release_changes import compare_releases
from gaugeflow.sources.releases import find_release
from gaugeflow.sources.tables import InputError
from tests import builders
from tests.builders import (
    NOON,
    entry,
    snapshot_files,
    page,
    make_reading,
    make_rectangle,
    series,
    store,
    collect_sorted,
)

CONFIG = DatasetConfig(
    min_area=50,
    bounds=Bounds(east=5),
    calendar=Calendar(1990, 1991),
    file_date=date(2022, 2, 3),
)


def make_variable(name: str, dtype: str, dims: list[str], **attrs: str | None) -> dict:
    attr_rows = [
        {"attr_name": key, "attr_value": value} for key, value in attrs.items()
    ]
    return {"var_name": name, "dtype": dtype, "dims": dims, "attrs": attr_rows}


@pytest.fixture(scope="module")
def lookups(tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("lookups")
    variables = [
        make_variable(
            "time", "float64", ["time"], units="days", _FillValue="-1", note=None
        ),
        make_variable("area", "float32", ["stations"], units="km²"),
        make_variable("Area", "int32", ["stations"]),
        make_variable("number", "int64", ["stations"]),
        make_variable("flags", "int32", ["time", "stations"]),
        make_variable("hydrographs", "float32", ["time", "stations"], units="m3 s-1"),
        make_variable("crs.name", "char", []),
    ]
    denied_rows = [{"station_id": "DENIED"}, {"station_id": "kept"}]
    template_rows = [
        {**row, "var_pos": position} for position, row in enumerate(variables)
    ]
    return {
        "denied_path": store(
            folder / "denied", schemas.DENIED_STATIONS_SCHEMA, denied_rows
        ),
        "regions_path": store(
            folder / "regions",
            schemas.REGION_VERTICES_SCHEMA,
            make_rectangle(0, 0, 40, 4, 50),
        ),
        "template_path": store(
            folder / "template", schemas.TEMPLATE_VARIABLES_SCHEMA, template_rows[::-1]
        ),
    }


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("tables")
    entries = [
        entry("KEPT", "b", area=50.5, lon=5.0),
        entry("KEPT", "B"),
        entry("OFF CALENDAR", "B", lon=math.nan),
        entry("SMALL", area=50.0),
        entry("UNKNOWN AREA", area=math.nan),
        entry("BLANKED", lon=9.0),
        entry("FAR", lon=5.1, lat=None),
        entry("DENIED"),
    ]
    reading_rows = [
        *series("KEPT", [1.5, None, 0.0]),
        make_reading("KEPT", date(1990, 2, 14), 9.0),
    ]
    reading_rows += [
        *series("OFF CALENDAR", [1.0], 2005),
        *series("BLANKED", [1.0]),
        *series("BLANKED", [math.inf]),
    ]
    reading_rows += [
        row
        for code in ("SMALL", "UNKNOWN AREA", "FAR", "DENIED")
        for row in series(code, [1.0])
    ]
    return {
        "stations_path": store(
            folder / "stations", schemas.GAUGE_STATIONS_SCHEMA, entries
        ),
        "readings_path": store(
            folder / "log", schemas.GAUGE_READINGS_SCHEMA, reading_rows
        ),
    }


@pytest.fixture(scope="module")
def release(spark, tables, lookups, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dataset"))
    return dataset.build_dataset(
        spark, **tables, **lookups, folder=folder, config=CONFIG
    )


def test_included_stations_are_ordered_named_and_numbered(release):
    columns = (
        "station_index",
        "basin_code",
        "station_id",
        "number",
        "name",
        "last_update",
        "file_date",
    )
    assert collect_sorted(release.read("stations"), *columns) == [
        (0, "B", "KEPT", 6199998, "Evry", "15-03-1990", "03-02-2022"),
        (1, "B", "OFF CALENDAR", None, "Evry", "15-01-2005", "03-02-2022"),
        (2, "b", "KEPT", 6199997, "Evry", "15-03-1990", "03-02-2022"),
    ]


def test_excluded_stations_report_first_matching_reason(release):
    assert dict(collect_sorted(release.read("excluded"), "station_id", "reason")) == {
        "SMALL": "small_area",
        "UNKNOWN AREA": "small_area",
        "BLANKED": "no_data",
        "FAR": "bad_location",
        "DENIED": "denied",
    }


def test_hydrograph_columns_span_calendar_and_use_zstd_compression(release):
    measured_series = [1.5, None, 0.0] + [None] * 21
    null_series = [None] * 24
    rows = release.read("variables").orderBy("station_index").collect()
    assert (
        [row.hydrographs for row in rows]
        == [row.mergedhydro for row in rows]
        == [measured_series, null_series, measured_series]
    )
    assert collect_sorted(release.read("time_axis"), "time_index", "time")[:2] == [
        (0, 0),
        (1, 31 * 86400),
    ]
    largest_file = max(
        Path(release.path("variables")).glob("*.parquet"),
        key=lambda path: path.stat().st_size,
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"


def test_output_uses_template_names_types_and_attributes(release):
    assert release.read("variables").dtypes[1:5] == [
        ("area", "float"),
        ("Area_", "int"),
        ("number", "bigint"),
        ("hydrographs", "array<float>"),
    ]
    assert collect_sorted(
        dataset.describe_dataset(release),
        "var_pos",
        "var_name",
        "attrs",
        "fill_value",
        "n_filled",
    ) == [
        (0, "time", ["units=seconds since 1990-01-15 00:00:00"], 1e20, 24),
        (1, "area", ["units=km²"], -999, 3),
        (2, "Area", [], None, 0),
        (3, "number", [], None, 2),
        (5, "hydrographs", ["units=m3 s-1"], 1e20, 4),
        (6, "crs.name", [], None, 0),
    ]
    attributes = release.read("attributes").first().asDict()
    assert attributes["ConversionDate"] == "2020-01-19"
    assert all(
        attributes[name] for name in ("history", "metadata", "Source", "MergeSource1")
    )


@pytest.mark.parametrize("missing", ["regions_path", "template_path"])
def test_missing_lookup_raises_before_writing_output(
    spark, tables, lookups, tmp_path, missing
):
    with pytest.raises(InputError):
        dataset.build_dataset(
            spark,
            **tables,
            **lookups | {missing: str(tmp_path / "none")},
            folder=str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "empty, schema",
    [
        ("regions_path", schemas.REGION_VERTICES_SCHEMA),
        ("template_path", schemas.TEMPLATE_VARIABLES_SCHEMA),
    ],
)
def test_empty_lookup_raises_input_error(spark, lookups, tmp_path, empty, schema):
    with pytest.raises(InputError, match="has no rows"):
        dataset.load_lookups(
            spark,
            **lookups | {empty: store(tmp_path / "empty", schema, [])},
            config=CONFIG,
        )


def test_second_release_preserves_existing_stations_and_numbers(
    spark, lookups, tmp_path
):
    reading_rows = [
        *series("OLD", [1.0]),
        *series("OLD", [None], day=9),
        *series("NEW", [1.0, 2.0], day=9),
    ]
    region_layer = dataset.prepare_region_layer(
        spark, lookups["regions_path"], str(tmp_path / "layer")
    )
    paths = (
        store(
            tmp_path / "stations",
            schemas.GAUGE_STATIONS_SCHEMA,
            [entry("NEW", "A"), entry("OLD", "B")],
        ),
        store(tmp_path / "log", schemas.GAUGE_READINGS_SCHEMA, reading_rows),
        lookups["denied_path"],
        region_layer.folder,
        str(tmp_path / "out"),
    )
    dataset.extend_dataset(
        spark,
        *paths,
        release_no=1,
        fetched_before=NOON + timedelta(days=1),
        config=CONFIG,
    )
    overview_df = dataset.read_station_overview(
        dataset.extend_dataset(spark, *paths, release_no=2, config=CONFIG)
    )
    assert collect_sorted(
        overview_df,
        "station_index",
        "station_id",
        "number",
        "first_release",
        "n_months",
        "last_update",
    ) == [
        (0, "OLD", 6199998, 1, 0, None),
        (1, "NEW", 6199997, 2, 2, "15-02-1990"),
    ]
    files_before = snapshot_files(tmp_path)
    assert dataset.extend_dataset(spark, *paths, release_no=2).number == 2
    with pytest.raises(InputError):
        dataset.extend_dataset(spark, *paths, release_no=4)
    assert snapshot_files(tmp_path) == files_before


def test_full_run_resumes_after_interruption_and_skips_completed_stages(
    spark, lookups, tmp_path, monkeypatch
):
    pages = [
        page("search", None, builders.search_html(A="Alps")),
        page("listing", "A", builders.listing_html("NO SHEET", "WHOLE", "NO GRID")),
        *(page("sheet", code, builders.sheet_html()) for code in ("WHOLE", "NO GRID")),
        *(
            page("grid", code, builders.grid_html((1990, [1.1, 2.2])))
            for code in ("WHOLE", "NO SHEET")
        ),
    ]
    pages_path = store(tmp_path / "pages", schemas.PORTAL_PAGES_SCHEMA, pages)
    output_dir = tmp_path / "out"

    def run_pipeline(*failing_stages: str):
        def raise_interrupt(*_):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            for stage in failing_stages:
                patch.setattr(full_run, stage, raise_interrupt)
            return full_run.build_dataset_from_pages(
                spark, pages_path, **lookups, folder=str(output_dir), config=CONFIG
            )

    for failing_stages in (
        ["build_discharge"],
        ["build_catalog", "publish_from_archive"],
    ):
        with pytest.raises(KeyboardInterrupt):
            run_pipeline(*failing_stages)
    assert find_release(spark, str(output_dir / "dataset")) is None
    release = run_pipeline("build_catalog", "build_discharge")
    overview_df = dataset.read_station_overview(release)
    assert collect_sorted(overview_df, "station_id", "number", "discharge_sum") == [
        ("WHOLE", 6199998, 1.1 + 2.2)
    ]
    exclusion_reasons = dict(
        collect_sorted(release.read("excluded"), "station_id", "reason")
    )
    assert exclusion_reasons == {"NO GRID": "no_data", "NO SHEET": "small_area"}
    files_before = snapshot_files(output_dir)
    assert (
        run_pipeline("build_catalog", "build_discharge", "publish_from_archive").number
        == 1
    )
    assert snapshot_files(output_dir) == files_before


def test_build_from_files_stores_rejected_rows_and_ignores_overflowing_values(
    spark, lookups, tmp_path
):
    files = {
        "META/BASSIN_A.csv": "header\nS;name;2.5;46.5;1;2;river;3;150;FR;\nshort;record\n",
        "OUTPUT/S.csv": ";0\n15/01/1990;1e39\n15/02/1990;1\n30/02/1990;2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    release = dataset.build_dataset_from_files(
        spark, str(tmp_path), **lookups, folder=f"{tmp_path}/out", config=CONFIG
    )
    assert collect_sorted(
        dataset.read_station_overview(release), "n_months", "discharge_sum"
    ) == [(1, 1.0)]
    assert collect_sorted(release.read("rejected_records")) == [
        ("META/BASSIN_A.csv", 1, "field_count", "short;record")
    ]
    assert collect_sorted(release.read("rejected_lines")) == [
        ("OUTPUT/S.csv", 4, "bad_date", "30/02/1990;2")
    ]


def test_export_uses_declared_fill_values(spark, tmp_path):
    entries = [entry("S", name="", river=None, area=-3.0, altitude=math.nan)]
    stations_path = store(tmp_path / "stations", schemas.GAUGE_STATIONS_SCHEMA, entries)
    readings_path = store(
        tmp_path / "log", schemas.GAUGE_READINGS_SCHEMA, series("S", [None, 0.0])
    )
    release = dataset.export_with_sentinels(
        spark, stations_path, readings_path, str(tmp_path / "out"), CONFIG
    )
    exported_rows = collect_sorted(
        release.read("entries"),
        "name",
        "river",
        "area",
        "altitude",
        "lat",
        "hydrograph",
    )
    assert exported_rows == [
        ("XXX", "XXX", -999, -999, 46.5, [1e20, 0.0] + [1e20] * 22)
    ]
    fill_values = collect_sorted(
        release.read("attributes"),
        "text_fill_value",
        "number_fill_value",
        "series_fill_value",
    )
    assert fill_values == [("XXX", "-999.0", "1e+20")]


def test_compare_releases_computes_changes_from_stored_data(spark, lookups, tmp_path):
    reading_rows = [
        *series("OLD", [1.0, 2.0, None, 4.0]),
        *series("OLD", [None, 2.5, 3.0, 9.0], day=8),
    ]
    reading_rows += [
        make_reading("OLD", date(1990, 4, 15), 4.0, day=9),
        *series("NEW", [0.1], 1991, day=9),
    ]
    paths = (
        store(
            tmp_path / "stations",
            schemas.GAUGE_STATIONS_SCHEMA,
            [entry("NEW", "A"), entry("OLD", "B")],
        ),
        store(tmp_path / "log", schemas.GAUGE_READINGS_SCHEMA, reading_rows),
        lookups["denied_path"],
        lookups["regions_path"],
        str(tmp_path / "dataset"),
    )
    dataset.extend_dataset(
        spark,
        *paths,
        release_no=1,
        fetched_before=NOON + timedelta(days=1),
        config=CONFIG,
    )
    dataset.extend_dataset(
        spark,
        *paths,
        release_no=2,
        template_path=lookups["template_path"],
        config=CONFIG,
    )
    files_before = snapshot_files(tmp_path / "dataset")
    assert collect_sorted(
        compare_releases(spark, paths[-1], 1, 2, str(tmp_path / "out")).read("changes")
    ) == [
        (0, 0, "OLD", 6199998, "month_blanked", date(1990, 1, 15), 1, None),
        (0, 1, "OLD", 6199998, "month_revised", date(1990, 2, 15), 2, 2.5),
        (0, 2, "OLD", 6199998, "month_added", date(1990, 3, 15), None, 3),
        (1, -1, "NEW", 6199997, "station_added", None, None, None),
        (1, 12, "NEW", 6199997, "month_added", date(1991, 1, 15), None, 0.1),
    ]
    assert snapshot_files(tmp_path / "dataset") == files_before
    with pytest.raises(InputError, match="does not extend"):
        compare_releases(spark, paths[-1], 2, 1, str(tmp_path / "out"))


def test_merge_appends_stations_fills_gaps_and_records_provenance(
    spark, release, lookups, tmp_path
):
    reading_rows = [*series("KEPT", [1.5, 2.0, 7.0, -1.0]), *series("NEW", [3.0])]
    other_release = dataset.build_dataset(
        spark,
        store(
            tmp_path / "stations",
            schemas.GAUGE_STATIONS_SCHEMA,
            [entry("NEW"), entry("KEPT", name="Other")],
        ),
        store(tmp_path / "log", schemas.GAUGE_READINGS_SCHEMA, reading_rows),
        **lookups,
        folder=str(tmp_path / "other"),
        config=CONFIG,
    )
    files_before = snapshot_files(Path(release.folder))
    merged = merging.merge_datasets(
        spark,
        [release.folder, other_release.folder, other_release.folder],
        str(tmp_path / "out"),
    )
    assert collect_sorted(
        merged.read("stations"),
        "station_index",
        "source_no",
        "number",
        "last_update",
        "n_conflicts",
    ) == [
        (0, 1, 6199998, "15-04-1990", 1),
        (1, 1, None, "15-01-2005", 0),
        (2, 1, 6199997, "15-04-1990", 1),
        (3, 2, 6199996, "15-01-1990", 0),
    ]
    first_station = merged.read("variables").filter("station_index = 0").first()
    assert (first_station.hydrographs[:4], first_station.mergedhydro[:4]) == (
        [1.5, None, 0, None],
        [1.5, 2, 0, -1],
    )
    assert collect_sorted(merged.read("fills")) == [
        (0, 1, 2),
        (0, 3, 2),
        (2, 1, 2),
        (2, 3, 2),
    ]
    assert merged.read("variables").schema == release.read("variables").schema
    attributes = merged.read("attributes").first().asDict()
    assert (
        other_release.folder in attributes["MergeSource2"]
        and "MergeSource3" not in attributes
    )
    assert snapshot_files(Path(release.folder)) == files_before
