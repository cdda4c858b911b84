"""Helpers for comparing result tables and querying a data directory with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, with floats last so that rounding differences do not change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual: pa.Array, expected: pa.Array, column_name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {column_name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            *map(pc.list_value_length, (actual, expected)), f"lengths of {column_name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), column_name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=column_name
        )
    else:
        assert actual.type.id == expected.type.id, f"type of {column_name}"
        np.testing.assert_array_equal(actual, expected, column_name)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for column_name in actual.column_names:
        _assert_same_values(
            actual[column_name].combine_chunks(),
            expected[column_name].combine_chunks(),
            column_name,
        )
