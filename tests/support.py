"""Test helpers: table builders, pure-Python reference implementations and result comparison."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.session import session_settings
from tallyfold.sources.tables import ALL_TABLES

_INTEGER_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}


def write_rows(path, table, rows):
    """Write rows as one Parquet file with the schema of `table`."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables, files=1):
    """Write a mapping of table to rows as Parquet files and return the data directory path."""
    for table, rows in tables.items():
        for file_index in range(files):
            write_rows(
                f"{table.path(str(data_dir))}/{file_index}.parquet",
                table,
                rows[file_index::files],
            )
    return str(data_dir)


def write_text_files(directory, files):
    """Write a mapping of file name to lines as text files and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Convert an iterable or DataFrame to a Counter for order-insensitive comparison."""
    return Counter(collect_tuples(rows) if hasattr(rows, "collect") else rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df):
    """Execute `df` and return the shuffle bytes written. Assumes one shuffle and no joins."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan_node = df.select("*")._jdf.queryExecution().executedPlan()
        plan_node.execute().count()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    return plan_node.metrics().apply("shuffleBytesWritten").value()


def run_with_crash_after_each_write(job, monkeypatch):
    """Crash and restart `job` after its first write to each table; return the crash count."""
    original_write = DataFrameWriter.parquet
    crashed_tables = set()

    def write_then_crash(writer, path):
        original_write(writer, path)
        table = re.sub("-[0-9a-f]+$", "", path)
        if table not in crashed_tables:
            crashed_tables.add(table)
            raise ConnectionError("stopped by the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_crash)
    while True:
        try:
            job()
            return len(crashed_tables)
        except (ConnectionError, StreamingQueryException) as error:
            assert "stopped by the test" in str(error)


def jvm_hash(text):
    code_units = memoryview(text.encode("utf-16")[2:]).cast("H")
    total = sum(
        unit * pow(31, power, 2**32) for power, unit in enumerate(reversed(code_units))
    )
    return (total + 2**31) % 2**32 - 2**31


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` matches DuckDB's columns, integer widths and rows, ignoring row order."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    for (name, dtype), column in zip(df.dtypes, cursor.description):
        assert _INTEGER_TYPES.get(dtype, str(column[1])) == str(
            column[1]
        ), f"{name} is {dtype}"
    expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _sort_key(row):
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
