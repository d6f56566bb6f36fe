"""Catalog of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyfold.queries import (
    custom_logic,
    feed,
    layout,
    people,
    sales,
    scalars,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Map names to the functions defined in `modules` that take `spark` and `data_dir` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no exact expected result."""
    constant_name = f"{query.__name__.removesuffix('_sql').upper()}_SQL"
    return getattr(inspect.getmodule(query), constant_name, None)


QUERIES = discover_queries(
    feed, sales, people, layout, text, scalars, custom_logic, streams
)
