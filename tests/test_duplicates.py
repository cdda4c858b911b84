import numpy as np
import pytest

from gaugeflow.operators import copies, duplicates
from gaugeflow.plans.registry import get_named_queries, get_sql_statements
from gaugeflow.schemas import (
    DENIED_STATIONS_SCHEMA,
    GAUGE_READINGS_SCHEMA,
    GAUGE_STATIONS_SCHEMA,
)
from tests.builders import (
    entry,
    month,
    generate_river_flows,
    series,
    store,
    table,
    collect_sorted,
    make_year_rows,
)
from tests.tables import assert_same_table, run_sql

FLOW = [float(n % 7) for n in range(30)]


def test_non_overlapping_pairs_are_kept_and_constant_series_have_null_correlation(
    spark,
):
    stations_df = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        [*map(entry, "ABCD"), entry("A", "Z", x=0.0), entry("E", x=None)],
    )
    years_df = make_year_rows(
        spark,
        {
            "A": FLOW,
            "B": [None, *(-2 * value for value in FLOW[1:5])],
            "C": [0.1] * 9,
            "E": FLOW,
        },
    )
    assert collect_sorted(
        duplicates.near_duplicate_stations(stations_df, years_df).filter(
            "station_a = 'A'"
        )
    ) == [
        ("A", "B", 0, 30, 4, 4, pytest.approx(-1)),
        ("A", "C", 0, 30, 9, 9, None),
        ("A", "D", 0, 30, 0, 0, None),
    ]


def test_transitive_and_exact_duplicates_form_one_group_spliced_by_rank(spark):
    chained_flows = {
        "A": FLOW[:20],
        "B": [None] * 4 + FLOW[4:28],
        "C": [None] * 14 + [2 * value for value in FLOW[14:]],
    }
    identical_flows = {f"twin {n}": chained_flows["A"] for n in range(12)}
    entries = [entry(code, x=400.0 * n) for n, code in enumerate(chained_flows)] + [
        entry(code, x=0.0) for code in identical_flows
    ]
    constant_flows = {"flat 1": [1.0] * 30, "flat 2": [1.0] * 30}
    stations_df = table(
        spark,
        GAUGE_STATIONS_SCHEMA,
        entries + [entry(code, x=0.0) for code in constant_flows],
    )
    spliced_df = duplicates.splice_duplicate_series(
        stations_df,
        make_year_rows(spark, chained_flows | identical_flows | constant_flows),
    )
    sources = ["A"] * 4 + ["B"] * 24 + ["C"] * 2
    assert collect_sorted(spliced_df) == [
        ("B", month(1990, n), chained_flows[source][n], source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("name", ["keep_longest_record", "duplicate_station_groups"])
def test_dense_duplicate_clusters_match_all_pairs_comparison(strained, tmp_path, name):
    rng = np.random.default_rng(4)
    flows = generate_river_flows(3, 4) ** np.array([[1], [-1], [8]])
    entries = [entry("STRAY", x=0.0, y=0.0)]
    reading_rows = series("STRAY", rng.random(60))
    for n in range(60):
        duplicate_flow = (
            flows[n % 3]
            if n < 20
            else flows[n % 3][: rng.integers(10, 48)] * (1 + n / 100)
        )
        entries.append(
            entry(f"S{n:02}", x=rng.normal(0, 5 + 6 * n), y=rng.normal(0, 5))
        )
        reading_rows += series(f"S{n:02}", duplicate_flow)
    store(tmp_path / "gauge_stations.parquet", GAUGE_STATIONS_SCHEMA, entries)
    store(tmp_path / "gauge_readings.parquet", GAUGE_READINGS_SCHEMA, reading_rows)
    store(
        tmp_path / "denied_stations.parquet",
        DENIED_STATIONS_SCHEMA,
        [{"station_id": "S07"}],
    )
    result = get_named_queries()[name](strained, str(tmp_path)).toArrow()
    assert_same_table(result, run_sql(tmp_path, get_sql_statements()[name]))


def test_identical_series_require_gaps_in_the_same_months(spark):
    flows = {
        "A": [*FLOW[:13], None, 5.0],
        "B": [-0.0, *FLOW[1:13], float("nan"), 5.0] + [None] * 30,
    }
    flows |= {
        "moved gap": [*FLOW[:13], 5.0, None],
        "a year late": [None] * 12 + flows["A"],
    }
    assert collect_sorted(copies.identical_series(make_year_rows(spark, flows))) == [
        ("A", "A", 2, 14),
        ("B", "A", 2, 14),
    ]
