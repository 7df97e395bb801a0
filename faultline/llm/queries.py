"""Named queries that take ``(spark, data_dir)`` and apply an operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, ...), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.chat import format_chats
from faultline.llm.corpus import load_documents, load_table, training_vocabulary
from faultline.llm.decontamination import find_contamination
from faultline.llm.exact_dedup import find_exact_duplicates
from faultline.llm.jaccard_join import near_duplicate_classes
from faultline.llm.language_id import fit_language_model, identify_languages
from faultline.llm.license_rules import SIGNATURES, Signature
from faultline.llm.licenses import scan_licenses
from faultline.llm.packing import pack_documents
from faultline.llm.tokens import ids_crc32
from faultline.llm.training_order import write_training_shards
from faultline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from faultline.llm.warc import (
    RECORD_END,
    header_field,
    page_records,
    read_archive,
    write_archive,
)
from faultline.sources.storage import scratch_folder

# These phrases are always reported, even inside a statement that the signatures classify differently.
BASE_PHRASES = (
    Signature("mit", ("mit",), "under the mit license", 0.7),
    Signature("apache-2", ("apache",), "apache license version 2", 0.7),
    Signature("cc-by-nc", ("cc",), "cc by nc", 0.7),
)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
ORDER_KEY = "epoch-0"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and positions of its base phrase matches."""
    scanned_df = scan_licenses(
        load_table(spark, data_dir, "documents"), SIGNATURES + BASE_PHRASES
    )
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["rule"] >= len(SIGNATURES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new content-addressed WARC archive, read it back and return each record's metadata.

    Response payloads come from the reconstructed record. Revisit records have none, so the referenced payload is used.
    """
    uri = scratch_folder(spark, "warc-archive")
    write_archive(page_records(load_table(spark, data_dir, "pages")), uri)
    block_expr = f"substring(record, length(header) + 1, length(record) - length(header) - {len(RECORD_END)})"
    payload = F.expr(f"if(record_type = 'revisit', payload, {block_expr})")
    return (
        read_archive(spark, uri)
        .withColumn("payload", payload)
        .select(
            header_field(F.col("header"), "Page-ID").cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            header_field(F.col("header"), "Refers-To-Page-ID")
            .cast("bigint")
            .alias("refers_to"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character models trained on the rule-labelled URLs."""
    return classify_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    packed = pack_documents(load_documents(spark, data_dir), training_vocabulary())
    checksum = ids_crc32(F.col("ids"), packed.vocabulary).alias("ids_crc32")
    return packed.pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, using a model trained with a 25% holdout."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    model = fit_language_model(
        load_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_languages(load_documents(spark, data_dir), model)
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched benchmark items."""
    contamination_df = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_classes(load_documents(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, write them as binary shards in shuffled order, and return the sequence index."""
    packed = pack_documents(load_documents(spark, data_dir), training_vocabulary())
    return write_training_shards(
        packed, scratch_folder(spark, "training-shards"), ORDER_KEY
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, dropping any that are a prefix of a longer conversation."""
    return format_chats(load_table(spark, data_dir, "conversations"))
