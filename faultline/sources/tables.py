"""The fleet's Parquet tables, with explicit schemas to avoid schema inference."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultline.concurrency import run_concurrently
from faultline.sources.arrivals import create_file_stream_reader
from faultline.vehicles import FEATURES, LABEL, RAW_TEXT_COLUMNS, INTEGER_FEATURES


@dataclass(frozen=True)
class Table:
    """A table's name, its DDL schema and the column that defines row arrival order."""

    name: str
    schema: str
    arrival_col: str

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def stream(
        self, spark: SparkSession, uri: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream Parquet files with this schema from a folder, at most ``max_files`` per batch."""
        return (
            create_file_stream_reader(spark, max_files).schema(self.schema).parquet(uri)
        )


_TEXT_FIELDS = ", ".join(f"{name} string" for name in RAW_TEXT_COLUMNS)
_FEATURE_FIELDS = ", ".join(
    f"{name} {'int' if name in INTEGER_FEATURES else 'double'}" for name in FEATURES
)

READINGS = Table(
    "obd_readings",
    f"row_id bigint, loaded_at timestamp_ntz, {_TEXT_FIELDS}",
    "loaded_at",
)
EXPORT_LINES = Table(
    "export_lines", "file_id bigint, line_no bigint, line_text string", "file_id"
)
SAMPLES = Table(
    "fault_samples",
    f"sample_id bigint, vehicle_id string, taken_at timestamp_ntz, {_FEATURE_FIELDS}, {LABEL} string",
    "sample_id",
)
REQUESTS = Table(
    "score_requests",
    "request_id bigint, vehicle_id string, taken_at timestamp_ntz, received_at timestamp_ntz, "
    "features array<double>",
    "received_at",
)
PREDICTION_LOG = Table(
    "prediction_log",
    "case_id bigint, run_id bigint, model_name string, true_class int, predicted_class int, "
    "logged_at timestamp_ntz",
    "run_id",
)


def write_table(df: DataFrame, uri: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        uri, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def write_tables(folder_uri: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder_uri>/<name>`` and read them back."""
    write_tasks = {
        name: partial(write_table, df, f"{folder_uri}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)
