"""Test exact deduplication for both heavy hitters and infrequent digests."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_columns_untouched,
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)

ROWS = [
    *[
        (index, "a hot" + " \t\n\v\f\r"[index % 6] * (1 + index % 3) + "text")
        for index in range(100, 200)
    ],
    *[(index, f"pair {index // 2}") for index in range(200, 400)],
    (None, "a hot text"),
    (1, " a hot text"),
    (2, "A hot text"),
    (3, "a hot text"),
    *make_edge_case_documents(),
]


def expected_dedup_results():
    ids_by_digest = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    for digest, ids in ids_by_digest.items():
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, min_id, len(ids), doc_id == min_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("support", [1e-4, 0.1, 1.0])
def test_results_are_independent_of_heavy_hitter_threshold(spark, support):
    docs_df = create_documents_df(spark, ROWS)
    duplicates_df = find_exact_duplicates(docs_df, support=support)
    deduped_df = drop_exact_duplicates(docs_df, support=support)
    assert_rows(duplicates_df, expected_dedup_results())
    assert_rows(
        deduped_df.select("doc_id"),
        {row[4]: (row[1],) for row in expected_dedup_results()}.values(),
    )
    assert_columns_untouched(deduped_df, docs_df)
    assert_no_python_udfs(duplicates_df)
    assert_no_python_udfs(deduped_df)


def test_find_heavy_hitters_returns_only_frequent_digests(spark):
    digest = F.expr(
        "CASE WHEN id % 3 = 1 THEN 'third' WHEN id % 30 = 5 THEN 'some' ELSE string(id % 9000) END"
    )
    digests_df = spark.range(30_000, numPartitions=20).select(
        F.col("id").alias("doc_id"), digest.alias("text_sha256")
    )
    assert_rows(
        find_heavy_hitters(digests_df, support=0.01),
        [("third", 1, 10_000), ("some", 5, 1000)],
    )


@pytest.mark.parametrize(
    ("hot_ids", "tied"), [(range(300), False), ([0] * 300, True), ([None] * 300, True)]
)
def test_rows_tied_on_min_id_are_deduplicated_before_shuffle(spark, hot_ids, tied):
    deduped_df = drop_exact_duplicates(
        create_documents_df(
            spark, [(500, "another"), *[(doc_id, "hot") for doc_id in hot_ids]]
        )
    )
    assert (
        bool(re.search("WindowGroupLimit.*Partial", get_physical_plan(deduped_df)))
        == tied
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), [(500, "another"), (hot_ids[0], "hot")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
