"""Query plan checks: jobs should shuffle and sort station-year rows or whole series, not the raw log or monthly rows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugeflow.functions.arrays import count_leading_nulls, pad_with_nulls, trim_nulls
from gaugeflow.jobs import release_changes
from gaugeflow.operators.pages import parse_pages
from gaugeflow.operators.readings import READING_KEY, last_readings
from gaugeflow.plans.registry import get_named_queries
from gaugeflow.relational.rows import keep_latest_by_key
from gaugeflow.schemas import (
    ARCHIVE_FILES_SCHEMA,
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
    PORTAL_PAGES_SCHEMA,
)
from gaugeflow.sources.releases import publish
from tests.builders import (
    entry,
    grid_html,
    month,
    page,
    make_reading,
    series,
    store,
    table,
    collect_sorted,
)


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures the physical plans of everything a named query writes and returns.

    The stations table looks small to Spark but exceeds the configured broadcast row limit.
    """
    flows = [float(n % 7) for n in range(130)]
    log = series("A", flows) + series("B", flows) + series("A", flows, day=30)
    store(tmp_path / "gauge_readings.parquet", GAUGE_READINGS_SCHEMA, log)
    store(
        tmp_path / "gauge_stations.parquet",
        GAUGE_STATIONS_SCHEMA,
        [entry("A"), entry("B")],
    )
    store(
        tmp_path / "portal_pages.parquet",
        PORTAL_PAGES_SCHEMA,
        [page("grid", "A", grid_html((1990, [9])))],
    )
    store(tmp_path / "denied_stations.parquet", DENIED_STATIONS_SCHEMA, [])
    store(tmp_path / "archive_files.parquet", ARCHIVE_FILES_SCHEMA, [])
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    session.conf.set("gaugeflow.maxBroadcastRows", "0")

    def with_explain(func):
        return lambda df, *args: df.explain() or func(df, *args)

    monkeypatch.setattr(dataframe_cls, "write", property(with_explain(DataFrameWriter)))
    for method in ("checkpoint", "mapInArrow"):
        monkeypatch.setattr(
            dataframe_cls, method, with_explain(getattr(dataframe_cls, method))
        )

    def capture_plans(name: str) -> str:
        get_named_queries()[name](session, str(tmp_path)).explain()
        return capsys.readouterr().out

    return capture_plans


def has_join_before_log_dedup(plans: str) -> bool:
    """Return whether a join runs between the scan of the readings log and its deduplication."""
    return any(
        "Join" in subplan
        for subplan in re.findall(
            r"partial_max_by\(discharge(.*?)Scan", plans, re.DOTALL
        )
    )


def test_keep_longest_record_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("keep_longest_record"))


def test_near_duplicate_stations_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("near_duplicate_stations"))


def test_splice_duplicate_series_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("splice_duplicate_series"))


def test_duplicate_station_groups_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("duplicate_station_groups"))


def test_time_axis_coverage_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("time_axis_coverage"))


def test_upsert_readings_shuffles_only_year_rows(plans_of):
    shuffles = re.findall(r"Exchange .*", plans_of("upsert_readings"))
    assert shuffles and all("obs_year" in shuffle for shuffle in shuffles)


def test_deduplication_by_year_keeps_latest_row_for_any_date(strained):
    days = [
        date(1, 1, 1),
        date(2000, 1, 15),
        date(2000, 2, 29),
        date(2000, 12, 15),
        date(9999, 12, 31),
        None,
    ]
    log = [
        make_reading(station_id, day, flow)
        for flow in (1.0, None)
        for station_id in ("A", None)
        for day in days
    ]
    log += [
        make_reading("A", days[1], 3.0, day=2),
        make_reading("B", days[1], 4.0, reading_id=None),
    ]
    readings_df = table(strained, GAUGE_READINGS_SCHEMA, log * 2)
    assert collect_sorted(last_readings(readings_df, "reading_id")) == collect_sorted(
        keep_latest_by_key(readings_df, READING_KEY, "reading_id")
    )


def sorts_monthly_rows(plans: str) -> bool:
    return bool(
        re.search(r"Sort \[station_id.*(month_no|month_of_year|discharge)#", plans)
    )


@pytest.mark.parametrize("name", ["publish_quality_flags", "discharge_spikes"])
def test_quality_checks_do_not_sort_monthly_rows(plans_of, name):
    assert not sorts_monthly_rows(plans_of(name))


def test_monthly_anomalies_does_not_sort_monthly_rows(plans_of):
    assert not sorts_monthly_rows(plans_of("monthly_anomalies"))


def test_export_with_sentinels_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("export_with_sentinels"))


def test_export_archive_deduplicates_log_before_join(plans_of):
    assert not has_join_before_log_dedup(plans_of("export_archive"))


def test_merge_crawled_series_reads_by_year_and_rebalances_only_changes(plans_of):
    plans = plans_of("merge_crawled_series")
    assert not re.search(r"Aggregate\(keys=\[station_id#\d+, obs_date", plans)
    assert len(re.findall(r"hashpartitioning\(key_bucket", plans)) == 1


def test_reconcile_series_sources_does_not_shuffle_monthly_rows(plans_of):
    assert not re.search(r"Exchange .*obs_date", plans_of("reconcile_series_sources"))


def test_track_regional_droughts_does_not_sort_monthly_rows(plans_of):
    assert not sorts_monthly_rows(plans_of("track_regional_droughts"))


@pytest.mark.parametrize("name", ["stuck_gauge_runs", "series_gaps"])
def test_run_detection_does_not_sort_monthly_rows(plans_of, name):
    assert not sorts_monthly_rows(plans_of(name))


def test_parse_pages_runs_only_the_parser_for_each_page_kind(spark, tmp_path, capsys):
    path = store(
        tmp_path / "pages",
        PORTAL_PAGES_SCHEMA,
        [page("grid", "A", grid_html((1990, [9])))],
    )
    parsed_df = parse_pages(spark.read.parquet(path))
    parsed_df.explain()
    guarded_kinds = re.findall(
        r"scan_tags\(CASE WHEN \(kind#\d+ = (\w+)\)", capsys.readouterr().out
    )
    assert sorted(guarded_kinds) == ["grid", "listing", "search", "sheet"]
    assert collect_sorted(
        parsed_df, "reason", "search", "listing", "sheet", "grid"
    ) == [(None, None, None, None, [(1990, [9])])]


def test_dense_series_round_trips_through_null_trimming_and_padding(spark):
    cases = [
        ([None, 1.0, None, 0.0, 1.0, None], [1, None, 0, 1]),
        ([None] * 3, []),
        ([2.0], [2]),
        (None, None),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "dense array<float>")
    dense = F.col("dense")
    restored = pad_with_nulls(
        trim_nulls(dense), count_leading_nulls(dense), F.size(dense)
    )
    assert [*map(tuple, df.select(restored, trim_nulls(dense)).collect())] == cases


def test_compare_releases_skips_all_null_month_blocks(
    spark, tmp_path, monkeypatch, capsys
):
    old = [{0: 1.0, 119: 2.0, 120: 3.0}, {130: 4.0}, {5: 5.0}]
    new = [{0: 1.0, 119: 2.5, 120: 3.5, 249: 6.0}, {}, {5: 5.0}, {}]
    time_axis = spark.createDataFrame(
        [(month(1990, index),) for index in range(250)], "obs_date date"
    )
    for records in (old, new):
        rows = [
            (station_index, [values.get(index) for index in range(250)])
            for station_index, values in enumerate(records)
        ]
        variables = spark.createDataFrame(
            rows, "station_index long, hydrographs array<double>"
        )
        stations = variables.selectExpr(
            "station_index", "'S' AS station_id", "station_index AS number"
        )
        publish(
            spark,
            str(tmp_path),
            stations=stations,
            variables=variables,
            time_axis=time_axis,
        )
    monkeypatch.setattr(
        release_changes, "publish", lambda spark, folder, changes: changes
    )
    changes_df = release_changes.compare_releases(
        spark, str(tmp_path), 1, 2, str(tmp_path / "out")
    )
    changes_df.explain()
    plan = capsys.readouterr().out
    assert (
        "lambdafunction" not in plan
        and len(re.findall(r"Filter .*array_max\(slice\(hydrographs", plan)) == 2
    )
    assert collect_sorted(changes_df.drop("station_id", "number")) == [
        (0, 119, "month_revised", date(1999, 12, 15), 2, 2.5),
        (0, 120, "month_revised", date(2000, 1, 15), 3, 3.5),
        (0, 249, "month_added", date(2010, 10, 15), None, 6),
        (1, 130, "month_blanked", date(2000, 11, 15), 4, None),
        (3, -1, "station_added", None, None, None),
    ]
