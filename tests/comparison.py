"""Helpers for building small DataFrames and comparing Spark results against DuckDB or literal rows."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultline.limits import BROADCAST_BYTES, MODEL_BYTES, TASK_ROWS, WINDOW_ROWS

TABLES = (
    "obd_readings",
    "export_lines",
    "fault_samples",
    "score_requests",
    "prediction_log",
)
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def query_duckdb(sql, data_dir):
    """Return a DuckDB relation for a query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql)


def assert_matches_sql(df, sql, data_dir):
    expected = query_duckdb(sql, data_dir)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows(df, expected.fetchall())


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles to nine significant digits."""
    got, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    assert len(got) == len(expected)
    for got_row, expected_row in zip(got, expected):
        assert _values_match(got_row, expected_row), f"{got_row} != {expected_row}"


def session_with_limits(spark, broadcast_bytes=None, window_rows=None, task_rows=None):
    """Create a separate session with the given size limits overridden."""
    session = spark.newSession()
    for limit, value in (
        (BROADCAST_BYTES, broadcast_bytes),
        (WINDOW_ROWS, window_rows),
        (TASK_ROWS, task_rows),
    ):
        if value is not None:
            session.conf.set(limit.setting, value)
    if broadcast_bytes == 0:
        session.conf.set(MODEL_BYTES.setting, 0)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_df(spark, schema, rows):
    """Create a small DataFrame via Arrow, so that reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def _sort_key(row):
    non_numeric = [repr(value) for value in row if not _is_number(value)]
    numeric = [
        float(f"{value:.9g}") if isinstance(value, float) else value
        for value in filter(_is_number, row)
    ]
    return non_numeric, numeric, [value is None for value in row]


def _values_match(got, expected):
    if isinstance(got, list | tuple) and isinstance(expected, list | tuple):
        return len(got) == len(expected) and all(map(_values_match, got, expected))
    if isinstance(got, float) and _is_number(expected):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-12)
    return got == expected
