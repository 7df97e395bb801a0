"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.csv_exports import (
    PARSED_SCHEMA,
    parse_exports,
    select_quarantined_lines,
    select_readings,
)
from faultline.streaming.job import StreamJob
from faultline.streaming.sinks import BatchTable
from faultline.vehicles import CSV_HEADERS


class ExportLoader(StreamJob):
    """Appends each file from `stream_lines` to the raw table once, and quarantines unparsable lines."""

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        super().__init__(spark, output_uri)
        fields = ", ".join(f"{name} string" for name in CSV_HEADERS)
        self._ingested = BatchTable(
            spark, f"{output_uri}/ingested", f"{PARSED_SCHEMA}, {fields}"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ingested.append(parse_exports(batch, CSV_HEADERS), batch_id)

    def result(self) -> DataFrame:
        return select_readings(self._ingested.read())

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, each with its rejection reason."""
        return select_quarantined_lines(self._ingested.read())
