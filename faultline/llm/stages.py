"""Persist intermediate results to shared storage, so that losing an executor only reruns its active tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from faultline.sources.storage import scratch_folder, settled


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compact, supports column pruning, and gives the planner an accurate size.
    """
    uri = f"{scratch_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(uri, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def checkpoint_and_compact(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, release its shuffle files, and coalesce it to at most one partition per core.

    Intended for DataFrames that are small relative to the corpus.
    """
    return settled(df).coalesce(df.sparkSession.sparkContext.defaultParallelism)


def arrow_uri(uri: str) -> str:
    """Convert a Spark URI for PyArrow by replacing Hadoop's ``s3a`` and ``s3n`` schemes with ``s3``."""
    return re.sub("^s3[an]://", "s3://", uri)


@contextmanager
def task_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task to a temporary path and rename it on completion, so that task retries are safe."""
    fs, path = FileSystem.from_uri(arrow_uri(uri))
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without a Spark session."""
    fs, path = FileSystem.from_uri(arrow_uri(uri))
    return fs.open_input_file(path)
