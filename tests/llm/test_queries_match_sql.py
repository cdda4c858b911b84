import pytest

from gaugeflow.llm import queries, queries_sql
from tests.tables import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    reference_sql = getattr(queries_sql, query.__name__.upper())
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, reference_sql)
    )
