"""Streaming file source for files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark ignores files older than the newest file by more than maxFileAge (one week by default). Moved and
# backfilled files keep their original modification times, so effectively disable the limit.
_MAX_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader that loads each file under a folder once, regardless of age, up to ``max_files`` per batch.

    The trade-off is that the stream tracks the path of every file it has ever read.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
