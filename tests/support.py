"""Helpers for building inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from shelfrank.limits import SETTING_PREFIX
from shelfrank.schemas import SCHEMAS
from shelfrank.sources.sinks import from_records

INTERACTIONS_SCHEMA = SCHEMAS["interactions"]

# Force small tables through the large-scale code paths: no broadcasts, split hot keys, sharded catalogues.
CLUSTER_LIMITS = {
    f"{SETTING_PREFIX}broadcast_bytes": 0,
    f"{SETTING_PREFIX}rows_per_slice": 150,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return from_records(spark, [dict(zip(column_names, row)) for row in rows], schema)


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps as microseconds."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in arrow_table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def run_sql(query, data_dir, **extra_tables):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual, expected, message=""):
    """Assert that column names and rows match, ignoring row order and comparing floats to nine digits."""
    expected_columns = (
        expected.column_names if isinstance(expected, pa.Table) else expected.columns
    )
    assert actual.columns == expected_columns, message
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), message
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row)), message


def read_csv_report(report_dir):
    """Read a report's rows as dicts. The directory must contain exactly one CSV file."""
    (path,) = Path(report_dir).glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row):
    def value_sort_key(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0 if value is None else 2, 0)
        return (1, repr(value) if isinstance(value, list) else value)

    return tuple(map(value_sort_key, row))
