"""Helpers for building test inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railshed.schemas import TABLE_SCHEMAS
from railshed.sources import stored
from railshed.sources.folders import publish_note

NAN = math.nan


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or from dicts whose missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from a schema or DDL string and rows in a format :func:`make_arrow_table` accepts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write rows as Parquet input tables and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{i} {value:.8e}" for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    assert rows, "an empty result would prove nothing"
    assert_rows(df, rows)


def final_plan(df):
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Override session config values for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def stop_before_commit(number):
    """Simulate a crash after the given commit's data files are written but before its manifest is published."""

    def fail_before_publish(spark, directory, manifest):
        if manifest["number"] == number:
            raise InterruptedError("stopped by the test")
        publish_note(spark, directory, manifest)

    return mock.patch.object(stored, "publish_note", fail_before_publish)


def stop_after_commit(number):
    """Simulate a crash immediately after the given commit's manifest is published."""

    def fail_after_publish(spark, directory, manifest):
        publish_note(spark, directory, manifest)
        if manifest["number"] == number:
            raise InterruptedError("stopped by the test")

    return mock.patch.object(stored, "publish_note", fail_after_publish)
