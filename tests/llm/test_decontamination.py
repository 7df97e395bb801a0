"""Test the FM-index and benchmark decontamination against brute-force scans. All benchmarks are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.decontamination import decontaminate, find_contamination
from faultline.llm.fm_index import FMIndex, suffix_array
from tests.comparison import assert_rows, make_df
from tests.llm.corpora import (
    assert_columns_untouched,
    create_documents_df,
    make_edge_case_documents,
    reference_word_matches,
    reference_words,
    generate_text,
)

PASSAGE = generate_text("passage", 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:20])),
    (9, "Straße, İstanbul?"),
    *[(2, "same ROW")] * 2,
    (3, "echo " * 14),
    (None, "without"),
    (4, None),
    (5, "?!"),
    (6, " ".join(generate_text("long", 60_000).split()[-13:])),
]
ROWS = [
    (1, "Née: " + ", ".join(PASSAGE).upper() + " — done"),
    (2, " ".join(PASSAGE[:12])),
    (3, " ".join(PASSAGE[12:24])),
    (4, f"{generate_text(4, 247)} {' '.join(PASSAGE[:13])}"),
    (5, f"{' '.join(PASSAGE[:13])} {generate_text(5, 248)}"),
    (6, "same row same row; and same row"),
    (7, "echo " * 500),
    *make_edge_case_documents(),
]


def brute_force(text):
    matches = reference_word_matches(text)
    words = reference_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = reference_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    runs = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i for i in hit_positions if i + 1 not in hit_positions),
    )
    spans = [
        (first, last + 1, matches[first].start(), matches[last].end())
        for first, last in runs
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        spans,
    )


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4)),
    st.integers(1, 9),
    st.lists(st.integers(-1, 4), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(symbols, repeats, pattern):
    alphabet, text = np.unique([*symbols * repeats, 9], return_inverse=True)
    pattern = [symbol if symbol < len(alphabet) - 1 else -1 for symbol in pattern]
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:].tolist()
    )
    index = FMIndex(text)
    pattern_lengths = np.array([len(pattern)])
    (first_row,), (count,) = index.search(
        np.array(pattern), pattern_lengths, pattern_lengths
    )
    expected = [
        i for i in range(len(text)) if text[i : i + len(pattern)].tolist() == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    ("session", "shard_bytes"),
    [("spark", 1 << 21), ("spark", 1), ("cramped_spark", 1200)],
)
def test_contamination_matches_brute_force_across_shard_sizes_and_benchmark_blocks(
    request, session, shard_bytes
):
    spark = request.getfixturevalue(session)
    contamination_df = find_contamination(
        create_documents_df(spark, ROWS, partitions=1),
        create_benchmark_df(spark),
        shard_bytes=shard_bytes,
    )
    actual = [
        (*row[:5], [tuple(span) for span in row.spans])
        for row in contamination_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *brute_force(text)) for doc_id, text in ROWS), key=repr
    )


def test_drops_contaminated_rows_and_optionally_cuts_spans_below_threshold(spark):
    docs_df = create_documents_df(spark, ROWS)
    clean_rows = [row for row in ROWS if not brute_force(row[1])[3]]
    clean_df = decontaminate(docs_df, create_benchmark_df(spark))
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_columns_untouched(clean_df, docs_df)
    trimmed_texts = dict(
        decontaminate(docs_df, create_benchmark_df(spark), cut_spans=True)
        .select("doc_id", "text")
        .collect()
    )
    assert 4 not in trimmed_texts and (
        trimmed_texts[5],
        trimmed_texts[2],
        trimmed_texts[9001],
    ) == (" " + generate_text(5, 248), ROWS[1][1], None)


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    contamination_df = find_contamination(
        create_documents_df(spark, ROWS), create_benchmark_df(spark, [])
    )
    assert_rows(
        contamination_df.groupBy("n_hit", "contaminated").count(),
        [(0, False, len(ROWS))],
    )
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()


def test_preserves_extra_columns_with_ambiguous_names(spark):
    docs_df = create_documents_df(
        spark, [(1, f"{generate_text(1, 50)} leaked")]
    ).selectExpr("*", "1 AS Score", "2 AS score")
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, "leaked")])
    clean_df = decontaminate(docs_df, benchmark_df, cut_spans=True)
    assert clean_df.dtypes == docs_df.dtypes
    assert clean_df.collect() == [(1, f"{generate_text(1, 50)} ", *docs_df.first()[2:])]
