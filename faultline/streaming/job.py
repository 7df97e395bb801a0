"""Base class for all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that applies micro-batches to tables under ``output_uri``.

    The checkpoint is stored alongside the tables, so a job restarted with the same location resumes where the
    previous run stopped. Uploads can arrive arbitrarily late, so jobs use no watermark and never drop late rows.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_uri: str) -> None:
        self.spark, self.output_uri = spark, output_uri

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given an interval such as ``'10 seconds'``."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_uri}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.apply_batch)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, such as stateful aggregations, that run before `apply_batch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""
