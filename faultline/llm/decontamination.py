"""Detect and remove benchmark contamination in training documents using one FM-index per shard.

Each task indexes the normalized words of one size-limited shard of documents at a time, runs a backward search for
every benchmark window (word n-gram), locates the matches and merges them into removal spans. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column, quote_identifier
from faultline.limits import BROADCAST_BYTES
from faultline.llm.arrays import (
    expand_ranges,
    lists_by_row,
    run_start_mask,
    struct_array,
)
from faultline.llm.expressions import let
from faultline.llm.fm_index import FMIndex
from faultline.llm.stages import stored
from faultline.llm.texts import (
    PLAIN_WORD_TRANSLATION,
    SLICE_BYTES,
    Words,
    map_text_slices,
    plain_words,
    split_words,
    text_or_empty,
)
from faultline.operators.joins import attach_group_stats
from faultline.sources.storage import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_SPANS = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, spans {_SPANS}, item_ids array<string>"
# A word takes at least 2 bytes as text and 20 bytes in `BenchmarkWindows`.
_WINDOW_BYTES_PER_TEXT_BYTE = 10


class BenchmarkWindows(NamedTuple):
    """The n-grams to search for. Window ``i`` is ``codes[ends[i] - lengths[i]:ends[i]]`` of ``item_ids[items[i]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Report the word spans in each document that match a window of ``benchmark``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive normalized words of an item, or
    the whole item if shorter. Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings),
    ``contaminated`` (at least one word, and at least ``percent`` percent of words, match) and ``spans``. A span covers
    words ``[first_word, end_word)`` and characters ``[start, end)``; overlapping and adjacent spans are merged.

    Null or empty text in either table has no words. A document larger than a shard is indexed whole. Rows are
    evaluated independently, so ids may be null or duplicated. Other columns are ignored. Items sharing an id count as
    one, and a null item id becomes the empty string. An empty benchmark matches nothing; empty input returns no rows.
    """
    df = docs.select(column(id_col).alias("row"), column(text_col).alias("text"))
    findings = _add_findings(df, benchmark, window_words, percent, shard_bytes)
    return findings.selectExpr(
        "row AS doc_id", "n_words", "n_hit", "item_ids", "contaminated", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    cut_spans: bool = False,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns.

    If ``cut_spans`` is set, also remove matched spans from the text of the remaining rows. Null text stays null.
    """
    df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    clean = _add_findings(df, benchmark, window_words, percent, shard_bytes).filter(
        "NOT contaminated"
    )
    if cut_spans:
        clean_text = remove_spans(F.col("text"), F.col("spans"))
        clean = clean.withColumn(
            "row", F.col("row").withField(quote_identifier(text_col), clean_text)
        )
    return clean.select("row.*")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given character spans from the text. The spans must be sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


def _add_findings(
    df: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    percent: int,
    shard_bytes: int,
) -> DataFrame:
    """Add match results to a DataFrame of ``row`` and ``text``, checking the benchmark's size before broadcasting."""
    spark = df.sparkSession
    items = benchmark.select(
        *[text_or_empty(F.col(name)).alias(name) for name in ("item_id", "text")]
    )
    items = materialize(items.distinct())
    benchmark_bytes = (
        items.agg(
            F.sum(F.octet_length("item_id") + F.octet_length("text") + 1)
        ).first()[0]
        or 0
    )
    n_blocks = -(
        -benchmark_bytes
        * _WINDOW_BYTES_PER_TEXT_BYTE
        // max(BROADCAST_BYTES.of(spark), shard_bytes)
    )

    def search_block(block: DataFrame) -> Column:
        windows = spark.sparkContext.broadcast(
            tuple(_build_windows(block.toArrow(), window_words))
        )
        return map_text_slices(
            lambda texts: _search(texts, BenchmarkWindows(*windows.value)),
            _FINDINGS_SCHEMA,
            F.col("text"),
            shard_bytes,
        )

    if n_blocks <= 1:
        findings = df.withColumn("found", search_block(items)).select(
            "row", "text", "found.*"
        )
    else:
        findings = _search_in_blocks(df, items, n_blocks, search_block)
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
    return findings.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _search_in_blocks(
    df: DataFrame,
    items: DataFrame,
    n_blocks: int,
    search_block: Callable[[DataFrame], Column],
) -> DataFrame:
    """Scan the documents once per block of a large benchmark, keep only the matches, and merge them by text digest."""
    keyed = df.withColumn("digest", F.sha2(text_or_empty(F.col("text")), 256))

    def find_matches(block_id: int) -> DataFrame:
        findings = search_block(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            )
        )
        results = keyed.withColumn("found", findings).select(
            "digest", "found.spans", "found.item_ids"
        )
        return stored(results.filter("size(spans) > 0").distinct(), "benchmark-hits")

    merged = (
        reduce(DataFrame.unionByName, map(find_matches, range(n_blocks)))
        .groupBy("digest")
        .agg(
            let(F.flatten(F.collect_list("spans")), _union_of_spans).alias("spans"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
        )
    )
    salted = keyed.withColumn("salt", F.col("row").cast("string"))
    return attach_group_stats(salted, merged, ["digest"], salt_by=["salt"]).select(
        "row",
        "text",
        F.size(plain_words(F.col("text"))).cast("bigint").alias("n_words"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _union_of_spans(spans: Column) -> Column:
    """Merge spans by sorting starts and ends separately and splitting wherever a start exceeds the previous end."""
    sorted_starts = F.sort_array(
        F.transform(spans, lambda span: F.array(span["first_word"], span["start"]))
    )
    sorted_ends = F.sort_array(
        F.transform(spans, lambda span: F.array(span["end_word"], span["end"]))
    )

    def build_span(start: Column, end: Column) -> Column:
        values = {
            "first_word": start[0],
            "end_word": end[0],
            "start": start[1],
            "end": end[1],
        }
        return F.struct(*[value.alias(name) for name, value in values.items()])

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index)[0] > F.get(ends, index - 1)[0], F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            build_span,
        )

    return let(
        sorted_starts, lambda starts: let(sorted_ends, lambda ends: merge(starts, ends))
    )


def _build_windows(items: pa.Table, window_words: int) -> BenchmarkWindows:
    items = items.sort_by("item_id")
    ids = items["item_id"].combine_chunks().cast(pa.string()).dictionary_encode()
    words = split_words(
        items["text"].cast(pa.large_binary()).to_pylist(), PLAIN_WORD_TRANSLATION
    )
    sizes = np.diff(words.bounds)
    lengths = np.minimum(sizes, window_words).astype(np.int32)
    counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    ends = expand_ranges(words.bounds[:-1] + lengths, counts)
    item_idx = np.repeat(ids.indices.to_numpy(), counts)
    return BenchmarkWindows(
        words.vocabulary,
        words.codes,
        ends,
        np.repeat(lengths, counts),
        item_idx,
        ids.dictionary,
    )


def _search(texts: list[bytes], windows: BenchmarkWindows) -> pa.Array:
    """Index one shard and return the benchmark matches for each of its texts."""
    words = split_words(texts, PLAIN_WORD_TRANSLATION)
    n_texts = len(texts)
    # End each text with a unique sentinel so that matches cannot cross text boundaries.
    sentinels = len(words.vocabulary) + np.arange(n_texts)
    index = FMIndex(np.insert(words.codes, words.bounds[1:], sentinels))

    shard_codes = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    rows, counts = index.search(
        shard_codes[windows.codes], windows.ends, windows.lengths
    )
    # Deduplicate windows within and across items so that each n-gram is located only once.
    matched = np.flatnonzero(counts)
    matched = matched[
        np.lexsort((windows.items[matched], windows.lengths[matched], rows[matched]))
    ]
    matched = matched[
        run_start_mask(rows[matched], windows.lengths[matched], windows.items[matched])
    ]
    ngram_starts = np.flatnonzero(
        run_start_mask(rows[matched], windows.lengths[matched])
    )
    ngrams = matched[ngram_starts]

    positions = index.locate(expand_ranges(rows[ngrams], counts[ngrams]))
    ngram_idx = np.repeat(np.arange(len(ngrams)), counts[ngrams])
    text_idx = np.searchsorted(words.bounds[1:] + np.arange(n_texts), positions)
    first_words = positions - text_idx
    spans = _merge_word_spans(
        words, first_words, first_words + windows.lengths[ngrams][ngram_idx]
    )

    text_idx, ngram_idx = _distinct_pairs(text_idx, ngram_idx)
    n_items = np.diff(ngram_starts, append=len(matched))[ngram_idx]
    source_items = windows.items[
        matched[expand_ranges(ngram_starts[ngram_idx], n_items)]
    ]
    text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, n_items), source_items)
    item_ids = lists_by_row(text_idx, windows.item_ids.take(item_idx), n_texts)
    return struct_array(n_words=np.diff(words.bounds), spans=spans, item_ids=item_ids)


def _merge_word_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent word ranges ``[start, end)`` within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    text_idx = words.text_of(starts)
    is_span_start = run_start_mask(text_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    char_starts, char_ends = words.char_spans(starts, ends - 1)
    offsets = words.bounds[text_idx]
    spans = struct_array(
        first_word=starts - offsets,
        end_word=ends - offsets,
        start=char_starts,
        end=char_ends,
    )
    return lists_by_row(text_idx, spans, len(words.bounds) - 1)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((right, left))
    order = order[run_start_mask(left[order], right[order])]
    return left[order], right[order]
