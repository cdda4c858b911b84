"""Tests for physical plan properties that query results on small data would not reveal."""

import re

import pytest

from gaugeflow.operators import regions
from gaugeflow.plans.inputs import Inputs
from gaugeflow.plans.registry import get_named_queries
from gaugeflow.relational.skew import broadcast_if_small
from gaugeflow.sources import archive


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query) -> str:
        df = (
            get_named_queries()[query](spark, small_data_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in order, from the first input to the output."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("normalize_station_names", 0),
        ("relocate_other_projection", 0),
        ("annual_discharge", 1),
        ("reading_revisions", 1),
        ("station_record_summary", 2),
        ("monthly_anomalies", 2),
        ("seasonal_regime", 2),
        ("low_flow_spells", 2),
        ("stuck_gauge_runs", 2),
        ("discharge_spikes", 2),
        ("discharge_trends", 2),
    ],
)
def test_query_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert (steps(plan).count("Scan"), steps(plan).count("Exchange")) == (1, n_shuffles)
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(kind,grid)" in plan_of("extract_discharge_grids")
    assert "GreaterThan(area,100.0)" in plan_of("out_of_bounds_stations")
    assert "fetched_at" not in plan_of("annual_discharge")


def test_pages_are_parsed_once_despite_downstream_filters(plan_of):
    assert plan_of("reproject_stations").count("scan_tags(") == 1


def test_files_are_parsed_without_a_shuffle(spark, small_data_dir, plan_of):
    files = Inputs(spark, small_data_dir).archive
    assert "Exchange" not in plan_of(archive.parse_series_lines(files)) + plan_of(
        archive.parse_catalog_records(files)
    )


def test_broadcast_semi_join_is_pushed_below_readings_aggregation(
    spark, small_data_dir, plan_of
):
    inputs = Inputs(spark, small_data_dir)
    operators = steps(
        plan_of(
            inputs.years.join(
                broadcast_if_small(inputs.denied, 3), "station_id", "left_semi"
            )
        )
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")


def test_polygon_layer_is_broadcast_only_when_small_and_never_cross_joined(
    spark, strained, small_data_dir, plan_of
):
    for session, expected_join in (
        (spark, "BroadcastHashJoin"),
        (strained, "SortMergeJoin"),
    ):
        inputs = Inputs(session, small_data_dir)
        plan = plan_of(
            regions.join_nearest_polygon(
                inputs.stations, regions.prepare_regions(inputs.vertices)
            )
        )
        assert {
            operator
            for operator in steps(plan)
            if "Join" in operator or "Cartesian" in operator
        } == {expected_join}
