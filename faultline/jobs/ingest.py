"""Ingest logger CSV exports into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.csv_exports import parse_exports, select_readings
from faultline.sources.csv_files import read_lines
from faultline.sources.tables import write_table
from faultline.vehicles import CSV_HEADERS


def ingest_exports(spark: SparkSession, input_uri: str, output_uri: str) -> DataFrame:
    """Read a directory of CSV files with headers, overwrite the ``ingested`` table, and return its readings.

    A single write produces both partitions, ``outcome=reading`` and ``outcome=quarantined``.
    """
    parsed = parse_exports(read_lines(spark, input_uri), CSV_HEADERS)
    return select_readings(
        write_table(parsed, f"{output_uri}/ingested", partition_by="outcome")
    )
