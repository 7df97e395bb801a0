"""Read and write CSV folders with headers, and read logger exports as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.sources.arrivals import create_file_stream_reader

# Escape quotes by doubling, treat backslashes literally and keep whitespace, so that values survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Lines end with LF or CRLF. A lone CR is common in adapter dumps and is not a line separator.
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header. By default all columns are strings and any line ending is accepted."""
    return spark.read.csv(
        uri, schema, lineSep=line_end, enforceSchema=False, **_CSV_OPTIONS
    )


def write_csv(df: DataFrame, uri: str) -> DataFrame:
    """Write a CSV folder with headers in overwrite mode and read it back."""
    df.write.csv(uri, mode="overwrite", lineSep="\n", **_CSV_OPTIONS)
    return read_csv(df.sparkSession, uri, df.schema, line_end="\n")


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read the lines of all files under a folder. Large files are read in parallel splits.

    Columns: ``source_file``, ``file_id`` (from a ``file_id=N`` folder in the path, else null),
    ``split_start`` (the byte offset of the line's split) and ``line_text``.
    """
    return _with_source_metadata(spark.read.options(**_LINE_OPTIONS).text(uri))


def stream_lines(
    spark: SparkSession, uri: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from incoming files with the `read_lines` schema. A file is never split across batches."""
    return _with_source_metadata(
        create_file_stream_reader(spark, max_files).options(**_LINE_OPTIONS).text(uri)
    )


def _with_source_metadata(lines: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    file_id = F.substring_index(F.substring_index(path, "/file_id=", -1), "/", 1)
    return lines.select(
        path.alias("source_file"),
        F.when(path.contains("/file_id="), file_id.try_cast("bigint")).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.expr(
            "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text"
        ),
    )
