"""Exact deduplication with skew handling for heavy hitters, using only built-in Spark functions.

A Misra-Gries summary identifies candidate frequent digests, which are then counted exactly. The id to keep for each
confirmed heavy hitter is broadcast, so its duplicates are resolved without a shuffle. Only the remaining digests are
shuffled, and none of them accounts for more than a ``support`` fraction of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.llm.texts import text_or_empty
from faultline.sources.storage import materialize

# The minimum support Spark allows. The summary has 1 / support counters, which also bounds the broadcast row count.
HEAVY_HITTER_SUPPORT = 1e-4
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text with ASCII whitespace runs collapsed to one space. Null counts as empty."""
    return F.sha2(F.regexp_replace(text_or_empty(text), _IRREGULAR_SPACE, " "), 256)


def find_heavy_hitters(
    digests: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return ``text_sha256``, ``keep_id`` and ``group_size`` for duplicate digests with frequency above ``support``.

    ``digests`` must have ``doc_id`` and ``text_sha256``. It is scanned three times, so it should be materialized.
    """
    # Build one summary per core rather than per file split, because a single task merges them.
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    summary = digests.coalesce(parallelism).freqItems(["text_sha256"], support)
    candidates = summary.select(F.explode(summary.columns[0]).alias("text_sha256"))
    return materialize(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1.0, support * digests.count()))
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: float = HEAVY_HITTER_SUPPORT,
) -> DataFrame:
    """Group rows by text and flag the row with the smallest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; other input columns are ignored.
    Null and empty texts are treated as equal, and texts are never truncated. Null ids sort last. Rows with the same
    id and text all count toward the group size and get the same ``kept`` flag. Empty input produces empty output.
    """
    digests = materialize(_digests(docs, id_col, text_col))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, support))
    digest_window = Window.partitionBy("text_sha256")
    non_skewed = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    annotated = digests.join(heavy_hitters, "text_sha256").unionByName(non_skewed)
    return annotated.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: float = HEAVY_HITTER_SUPPORT,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, preserving all columns regardless of name.

    Heavy-hitter duplicates are dropped before the shuffle; if several tie for the smallest id, at most one per task
    is shuffled. Exactly one row is kept per text, even with duplicate rows or null ids. If rows have the same id and
    text but differ in other columns, an arbitrary one is kept.
    """
    digests = materialize(_digests(docs, id_col, text_col))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, support))
    keep_counts = (
        digests.join(heavy_hitters, "text_sha256")
        .filter("doc_id <=> keep_id")
        .groupBy("text_sha256")
        .count()
    )
    digest_window = Window.partitionBy("text_sha256").orderBy(
        F.asc_nulls_last("doc_id")
    )
    # With row_number, Spark sorts each task's rows to prune them before the shuffle. That only pays off with ties.
    if keep_counts.filter("count > 1").isEmpty():
        row_number = F.count("*").over(
            digest_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        row_number = F.row_number().over(digest_window)
    return (
        _digests(docs, id_col, text_col, F.struct("*").alias("row"))
        .join(heavy_hitters, "text_sha256", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _digests(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        column(id_col).alias("doc_id"),
        text_digest(column(text_col)).alias("text_sha256"),
        *extra_cols,
    )
