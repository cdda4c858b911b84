"""Registry for looking up queries and their SQL statements by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import plans


def _iter_module_members() -> Iterator[tuple[str, object]]:
    for module in pkgutil.iter_modules(plans.__path__):
        members = vars(import_module(f"{plans.__name__}.{module.name}"))
        yield from (
            (name, member)
            for name, member in members.items()
            if not name.startswith("_")
        )


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package whose parameters are exactly (spark, data_dir), keyed by name."""
    functions = (
        (name, member)
        for name, member in _iter_module_members()
        if inspect.isfunction(member)
    )
    return {
        name: query
        for name, query in functions
        if [*inspect.signature(query).parameters] == ["spark", "data_dir"]
    }


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one, read from the constant with its upper-cased name."""
    members = dict(_iter_module_members())
    return {
        name: members[name.upper()]
        for name in get_named_queries()
        if name.upper() in members
    }
