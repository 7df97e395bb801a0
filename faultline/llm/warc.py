"""A content-addressed archive of WARC records (ISO 28500).

An archive is two Parquet tables. ``payloads/`` stores deduplicated payloads keyed by SHA-256, and ``headers/``
stores the raw bytes that precede each record's payload. Joining them reconstructs the records byte for byte.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.llm.texts import text_or_empty
from faultline.operators.joins import (
    attach_group_stats,
    compute_salt,
    salted_join,
    salt_bitmask,
)
from faultline.sources.storage import materialize

MIN_REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Standard WARC profile URI for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcRecords(NamedTuple):
    """WARC records split into headers and payloads. Both tables have one row per record, with the same ``salt``.

    Attributes:
        headers: ``header`` (binary), ``payload_key`` and ``salt`` (`compute_salt` of any columns that vary by record).
        payloads: ``payload`` (binary), ``payload_key`` and ``salt``.
    """

    headers: DataFrame
    payloads: DataFrame


def payload_key(payload: Column) -> Column:
    """Return the payload's SHA-256 key. The SHA-1 digest in WARC headers is too weak for deduplication."""
    return F.unhex(F.sha2(payload, 256))


def header_field(header: Column, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, returning null if it is missing."""
    fields = F.substring_index(F.make_valid_utf8(header.cast("string")), "\r\n\r\n", 1)
    return F.nullif(
        F.trim(F.regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:([^\r\n]*)", 1)),
        F.lit(""),
    )


def page_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> WarcRecords:
    """Build one WARC record per row, with the full UTF-8 encoded HTML as its payload.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the largest ID is a ``response`` and the
    others are ``revisit`` records that refer to it. The page ID is stored in the ``Page-ID`` field.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and line breaks in URLs are
    percent-encoded. Null IDs rank below all other IDs. Rows that tie for the largest ID are all responses, and
    duplicate rows produce duplicate records. Other columns are ignored. Empty input produces no records.
    """
    payload = text_or_empty(column(html_col)).cast("binary")
    captures = pages.select(
        column(id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        payload.alias("payload"),
    ).withColumns(
        {
            "payload_key": payload_key(F.col("payload")),
            "salt": compute_salt("page_id", "url"),
        }
    )
    metadata = captures.withColumns(
        {"size": F.octet_length("payload"), "sha1": F.sha1("payload")}
    )
    metadata = materialize(metadata.drop("payload"))
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    joined = attach_group_stats(
        metadata, originals, ["payload_key"], salt_by=["page_id", "url"]
    )
    headers = joined.select(
        _page_header(captured_at).cast("binary").alias("header"), "payload_key", "salt"
    )
    return WarcRecords(headers, captures.select("payload", "payload_key", "salt"))


def write_archive(records: WarcRecords, uri: str) -> None:
    """Write records to a new archive.

    Payloads are deduplicated by their exact bytes, with map-side partial aggregation. A key collision between
    different payloads raises an error. Headers are written last, so a readable archive is always complete.
    """
    spark = records.headers.sparkSession
    deduplicated = records.payloads.groupBy("payload_key", "payload").agg(
        salt_bitmask(F.col("salt")).alias("salts")
    )
    deduplicated.write.parquet(f"{uri}/payloads", compression="zstd")
    if (
        _read_payloads(spark, uri)
        .groupBy("payload_key")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ValueError(f"Different payloads share a key in {uri}")
    records.headers.select("header", "payload_key", "salt").write.parquet(
        f"{uri}/headers", compression="zstd"
    )


def read_archive(spark: SparkSession, uri: str) -> DataFrame:
    """Reconstruct all records in an archive, raising an error if a payload is missing or does not match its key.

    Returns ``record_type``, ``header``, ``payload``, ``payload_bytes``, ``payload_sha1`` and ``record`` (the
    serialized WARC record). For revisits, the referenced payload appears in ``payload`` but not in ``record``.
    Payloads are shuffled only if one of those two columns is used. The join is salted to handle skewed payload keys.
    """
    checksum_ok = F.assert_true(
        payload_key(F.col("payload")) == F.col("payload_key"),
        f"A payload in {uri} is damaged",
    )
    payloads = (
        _read_payloads(spark, uri)
        .filter(checksum_ok.isNull())
        .selectExpr(
            "payload_key",
            "payload",
            "bigint(octet_length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_sha1",
            "salts AS _salts",
        )
    )
    headers = spark.read.schema("header binary, payload_key binary, salt int").parquet(
        f"{uri}/headers"
    )
    payload_exists = F.assert_true(
        F.col("payload_bytes").isNotNull(), f"A payload in {uri} is missing"
    )
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(
        F.col("payload")
    )
    return (
        salted_join(headers, payloads, ["payload_key"], F.col("salt"))
        .filter(payload_exists.isNull())
        .withColumn("record_type", header_field(F.col("header"), "WARC-Type"))
        .withColumn("record", F.concat("header", block, F.lit(RECORD_END)))
        .select(
            "record_type",
            "header",
            "payload",
            "payload_bytes",
            "payload_sha1",
            "record",
        )
    )


def _read_payloads(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(
        "payload_key binary, payload binary, salts bigint"
    ).parquet(f"{uri}/payloads")


def _page_header(captured_at: str) -> Column:
    """Build a page's WARC header, followed by its HTTP response header."""
    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = _header_block("HTTP/1.1 200 OK", http_fields)
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_header_block("WARC/1.1", warc_fields), http_header)


def _header_block(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so task retries are deterministic and a revisit can derive its response's ID."""
    digest = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), F.hex("payload_key"))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
