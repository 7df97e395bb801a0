"""Test the named corpus queries against reference SQL, and the pipeline on a corpus with injected bad records."""

import duckdb
import pytest

import corpus_pipeline
from faultline.llm import queries, queries_sql
from faultline.llm.corpus import load_table
from tests.comparison import SPARK_TYPES, assert_rows, make_df
from tests.llm.corpora import (
    assert_columns_untouched,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries_sql.BASE_PHRASE_MATCHES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.url_verdicts, queries_sql.MATCHING_URL_RULES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS),
        (queries.near_copies, queries_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, fleet_dir, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{fleet_dir}/{table_name}.parquet'"
        )
    expected = connection.sql(sql)
    actual_df = query(spark, fleet_dir).select(expected.columns)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        SPARK_TYPES[str(dtype)] for dtype in expected.types
    ]
    assert_rows(actual_df, expected.fetchall())


def test_shards_contain_all_packed_tokens(spark, fleet_dir):
    pieces_df = queries.packed_pieces(spark, fleet_dir)
    index_df = queries.training_shards(spark, fleet_dir)
    assert_rows(
        index_df.select("sequence_id", "n_tokens"),
        pieces_df.groupBy("sequence_id").sum("length").collect(),
    )


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    docs_df = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_pipeline_stage_removes_its_injected_bad_record(spark, tmp_path):
    # All texts are synthetic.
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(10)]
    bad_rows = [
        (20, "12345 !?"),
        (21, generate_text(1, 100).replace(" ", "\n")),
        (22, generate_text(2, 103)),
        (23, generate_text("exam", 90)),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None)
        for doc_id, text in clean_rows + bad_rows + make_edge_case_documents()
    ]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, generate_text("exam", 20))])
    )
    expected_ids = [*range(10), 9004, 9005, 9006, 9007, 9007, None]
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", [9004, 9005, 9006, 9006, 9007, 9007, None]),
        ("exact_dedup", [9001, 9003, 9004, 9005, 9006, 9007, 9007, None]),
        ("jaccard_join", [doc_id for doc_id, _ in make_edge_case_documents()]),
        (
            "decontamination",
            [9001, 9002, 9003, 9004, 9005, 9006, 9006, 9007, None, None],
        ),
        ("packing", [doc_id for doc_id, _ in make_edge_case_documents()]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, survivors
):
    rows = [
        (doc_id, text, "en" if doc_id else None)
        for doc_id, text in make_edge_case_documents()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(None, "One id!"), (1, None), (1, "")]
    )
    docs_df = load_table(spark, corpus_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert_columns_untouched(result_df, docs_df)
    assert_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in survivors])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
