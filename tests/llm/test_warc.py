"""Exact round-trip tests for the content-addressed archive and WARC files. All pages are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultline.llm import queries
from faultline.llm.warc import header_field, page_records, read_archive, write_archive
from faultline.llm.warc_files import read_warc_files, write_warc_files
from tests.comparison import assert_rows, make_df
from tests.llm.corpora import with_clashing_columns

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *[(page_id, f"http://a.example/{page_id}", LARGE) for page_id in range(100, 200)],
    (None, "http://a.example/unnamed", LARGE),
    (1, "http://a.example/a b\r\nWARC-Type: revisit", SMALL),
    (2, None, SMALL),
    (3, "http://a.example/null", None),
    (4, "", ""),
    (
        5,
        "http://a.example/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 100_000,
    ),
    *[(6, "http://a.example/twice", "y" * 2000)] * 2,
]


def round_trip_archive(spark, rows, uri):
    pages = with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows).repartition(3)
    )
    write_archive(page_records(pages), uri)
    return read_archive(spark, uri)


def make_warc_record(warc_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\nContent-Type: {content_type}\r\nCONTENT-LENGTH:{len(block)}\r\n"
    return header.encode() + b"X-Note: caf\xe9\r\n\r\n" + block + b"\r\n\r\n"


def test_archive_round_trips_pages_and_deduplicates_payloads(any_spark, tmp_path):
    ids = [
        header_field(F.col("header"), name).cast("bigint")
        for name in ("page-id", "Refers-To-Page-ID")
    ]
    actual = round_trip_archive(any_spark, PAGES, str(tmp_path)).select(
        *ids, "record_type", "payload_bytes", "payload_sha1"
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 199
        ref_and_type = (199, "revisit") if is_revisit else (None, "response")
        expected.append(
            (page_id, *ref_and_type, len(payload), hashlib.sha1(payload).hexdigest())
        )
    assert_rows(actual, expected)
    stored_payloads = pq.read_table(tmp_path / "payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in PAGES}
    )


def test_warc_files_round_trip_and_revisits_reference_original_response(
    spark, tmp_path
):
    records = round_trip_archive(spark, PAGES, f"{tmp_path}/first")
    assert write_warc_files(records, f"{tmp_path}/the files") == len(PAGES)
    write_archive(read_warc_files(spark, f"{tmp_path}/the files"), f"{tmp_path}/second")
    assert_rows(
        read_archive(spark, f"{tmp_path}/second").select("record"),
        records.select("record").collect(),
    )
    id_pairs = records.select(
        *[header_field(F.col("header"), name) for name in ("Page-ID", "WARC-Record-ID")]
    ).collect()
    references = records.filter("record_type = 'revisit'").select(
        header_field(F.col("header"), "WARC-Refers-To")
    )
    assert_rows(references.distinct(), [(dict(id_pairs)["199"],)])


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    originals = [
        make_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n"
        ),
        make_warc_record(
            "response",
            "application/http; msgtype=response",
            b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n" + body,
        ),
        make_warc_record(
            "response", "application/http", b"HTTP/1.1 404 Gone\r\n\r\n" + body
        ),
        make_warc_record("resource", "image/png", body),
        make_warc_record(
            "revisit", "application/http", b"HTTP/1.1 304 Not Modified\r\n\r\nstray"
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(originals[:3]))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[3:])))
    write_archive(read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    assert_rows(
        read_archive(spark, f"{tmp_path}/archive").select("record"),
        [(original,) for original in originals],
    )
    assert (
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist().count(body)
        == 1
    )

    # Deliberately truncate a record.
    (tmp_path / "in/c.warc").write_bytes(originals[1][:-9])
    with pytest.raises(PySparkException, match="c.warc has a record that does not end"):
        read_warc_files(spark, f"{tmp_path}/in").headers.collect()


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda payloads: payloads.withColumn(
                "payload", F.lit(b"deliberately corrupted")
            ),
            "is damaged",
        ),
        (lambda payloads: payloads.limit(1), "is missing"),
        (
            lambda payloads: payloads.withColumn("payload_key", F.lit(b"one key")),
            "share a key",
        ),
    ],
)
def test_corrupt_missing_or_colliding_payloads_raise(spark, tmp_path, damage, message):
    records = page_records(
        spark.createDataFrame(
            pa.table({"page_id": [1, 2], "url": ["a", "b"], "html": ["a", "b"]})
        )
    )
    with pytest.raises((PySparkException, ValueError), match=message):
        write_archive(
            records._replace(payloads=damage(records.payloads)), str(tmp_path)
        )
        read_archive(spark, str(tmp_path)).select("record_type").collect()


def test_archived_pages_computes_size_and_digest_from_reconstructed_bytes(
    spark, tmp_path, monkeypatch
):
    def query_metadata():
        return queries.archived_pages(spark, str(tmp_path)).select(
            "page_id", "payload_bytes", "payload_digest"
        )

    def make_expected_row(page_id, payload):
        return page_id, len(payload), hashlib.sha1(payload).hexdigest()

    make_df(spark, "page_id bigint, url string, html string", PAGES).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(
        query_metadata(),
        [
            make_expected_row(page_id, (html or "").encode())
            for page_id, _, html in PAGES
        ],
    )

    # Replace the reconstructed bytes with stub values; the reported sizes and digests must reflect them.
    overrides = {
        "record": F.concat("header", F.lit(b"rebuilt\r\n\r\n")),
        "payload": F.lit(b"joined"),
    }
    monkeypatch.setattr(
        queries,
        "read_archive",
        lambda *args: read_archive(*args).withColumns(overrides),
    )
    payloads = [
        (page_id, b"joined" if html == LARGE and page_id != 199 else b"rebuilt")
        for page_id, _, html in PAGES
    ]
    assert_rows(
        query_metadata(),
        [make_expected_row(*id_and_payload) for id_and_payload in payloads],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_archive(spark, [], str(tmp_path)).isEmpty()
