"""Shared storage: scratch folders, reliable checkpoints and small text files on any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """Return the storage root, which is shared by all executors and survives executor loss."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="faultline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once into a reliable checkpoint, for results that are read several times."""
    if df not in _checkpoints:
        get_shared_root(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def settled(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and clean up the shuffle files immediately."""
    result = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return result


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty folder under the shared root and return its URI."""
    uri = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, uri)
    return uri


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, so that other libraries resolve it to the same file system as Spark."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def move(spark: SparkSession, source_uri: str, target_uri: str) -> None:
    """Move a file or folder within the same file system. The target must not already exist."""
    fs, source = _get_fs_and_path(spark, source_uri)
    if not fs.rename(source, _get_fs_and_path(spark, target_uri)[1]):
        raise OSError(f"Could not move {source_uri} to {target_uri}")


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def list_folders_with_marker(spark: SparkSession, uri: str, marker: str) -> list[str]:
    """Return the names of the folders directly under ``uri`` that contain a file called ``marker``."""
    fs, pattern = _get_fs_and_path(spark, f"{uri}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, path = _get_fs_and_path(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
