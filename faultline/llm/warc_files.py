"""Import and export of standard ``.warc`` and ``.warc.gz`` files for a content-addressed archive."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.stages import open_file, task_file
from faultline.llm.warc import RECORD_END, WarcRecords, payload_key
from faultline.operators.joins import compute_salt
from faultline.sources.storage import exists, make_folder, qualify_uri

_BATCH_BYTES = 8 << 20


def write_warc_files(records: DataFrame, uri: str) -> int:
    """Write the ``record`` column to a new directory, one file per partition and one gzip member per record.

    Returns the number of records written.
    """
    spark = records.sparkSession
    if exists(spark, uri):
        raise FileExistsError(uri)
    make_folder(spark, uri)
    output_dir = qualify_uri(spark, uri)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_file(
            f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as file:
            for batch in batches:
                for record in batch["record"]:
                    file.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
                yield pa.record_batch({"written": [len(batch)]})

    return (
        records.select("record")
        .mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def read_warc_files(spark: SparkSession, uri: str) -> WarcRecords:
    """Recursively read a directory of WARC files into records for `write_archive`. Each task streams its files.

    The payload is the body for HTTP records, empty for revisits, and the full content block for all other records.
    A truncated or malformed file raises an error that includes its path.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(uri).select(F.col("_metadata.file_path").alias("path"))
    records = files.mapInArrow(_read_files, "header binary, payload binary")
    keyed_records = records.withColumns(
        {"payload_key": payload_key(F.col("payload")), "salt": compute_salt("header")}
    )
    return WarcRecords(keyed_records.drop("payload"), keyed_records.drop("header"))


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
            for header, payload in _split_records(stream, path):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path} has bytes where a WARC record should start")
        while not header.endswith(b"\r\n\r\n") and (line := stream.readline()):
            header += line
        fields = {
            name.lower(): value.strip()
            for name, value in re.findall(rb"\r\n([\w-]+):([^\r\n]*)", header)
        }
        content_length = fields.get(b"content-length", b"")
        block = stream.read(int(content_length)) if content_length.isdigit() else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path} has a record that does not end at its Content-Length"
            )

        if fields.get(b"warc-type") == b"revisit":
            yield header + block, b""
        elif fields.get(b"content-type", b"").lower().startswith(b"application/http"):
            http_header, separator, body = block.partition(b"\r\n\r\n")
            yield header + http_header + separator, body
        else:
            yield header, block
