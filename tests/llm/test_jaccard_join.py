"""Test the grouped prefix join and connected components against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from faultline.llm.components import connected_components
from faultline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    near_duplicate_links,
)
from faultline.llm.shingles import set_summary, shared_shingles
from faultline.llm.stages import stored
from tests.comparison import assert_rows, make_df
from tests.llm.corpora import (
    assert_columns_untouched,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_corpus():
    """Build a corpus with a near-threshold cluster, sliding windows, nested excerpts, boilerplate and boundary cases."""
    rng = random.Random(0)
    chain_words = generate_text("line", 400).split()
    texts = [
        apply_random_edits(generate_text("crowd", 90), rng, rng.randrange(7))
        for _ in range(220)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 300, 5)]
    texts += [generate_text("nested", length) for length in (44, 54, 67, 83, 84, 200)]
    texts += [
        f"{generate_text('notice', 80)} {generate_text(seed, rng.randrange(4, 25))}"
        for seed in range(60)
    ]
    texts += [
        generate_text(seed, rng.randrange(1, 12), vocabulary=2) for seed in range(60)
    ]
    texts += ["Two Words", "two\twords ", "two words.", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[0]),
        (None, generate_text("nested", 201)),
        *make_edge_case_documents(),
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, similarity):
    rows, shingle_size = (
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)),
        similarity.shingle_words,
    )
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in doc_words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    roots = find_connected_components(range(len(rows)), edges)
    return [
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], row == rows[roots[i]])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig()),
        ("cramped_spark", SimilarityConfig(3, 87, bucket_shingles=100, common_from=30)),
    ],
)
def test_near_duplicate_classes_match_brute_force(request, session, similarity):
    docs_df = create_documents_df(request.getfixturevalue(session), make_corpus())
    assert_rows(
        near_duplicate_classes(docs_df, similarity=similarity),
        brute_force(make_corpus(), similarity),
    )


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig()),
        ("cramped_spark", SimilarityConfig(3, 87, bucket_shingles=100, common_from=30)),
    ],
)
def test_near_duplicate_links_match_brute_force(request, session, similarity):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        shingle_size = similarity.shingle_words
        return frozenset(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        )

    rows = [(doc_id, extract_shingles(text)) for doc_id, text in make_corpus()]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    first_ids = {}
    for doc_id, shingles in rows:
        if shingles:
            first_ids.setdefault(shingles, doc_id)
    expected_links = [
        (first_ids[a], first_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
        if 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    result = near_duplicate_links(
        create_documents_df(request.getfixturevalue(session), make_corpus()),
        similarity=similarity,
    )
    assert_rows(
        result.links.selectExpr(
            "set_id.id AS one", "other_set_id.id AS other", "jaccard"
        ),
        expected_links,
    )
    expected_membership = [
        (doc_id, len(shingles), first_ids.get(shingles), not shingles)
        for doc_id, shingles in rows
    ]
    assert_rows(
        result.membership.selectExpr(
            "doc_id", "n_shingles", "set_id.id", "set_id IS NULL"
        ),
        expected_membership,
    )


def test_empty_input_returns_no_links(spark):
    assert all(
        df.isEmpty() for df in near_duplicate_links(create_documents_df(spark, []))
    )


def test_keeps_first_document_per_class(spark):
    docs_df = create_documents_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(
        docs_df, similarity=SimilarityConfig(common_from=50)
    )
    assert_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force(make_corpus(), SimilarityConfig()) if row[3]],
    )
    assert_columns_untouched(deduped_df, docs_df)


def test_two_stage_shingle_shuffle_matches_single_stage(spark):
    texts_df = create_documents_df(spark, make_corpus()).select("text")
    summaries_df = stored(
        texts_df.select(set_summary(F.col("text"), 5).alias("set")).select("set.*"),
        "sets",
    )
    single_stage_df, two_stage_df = (
        shared_shingles(texts_df, summaries_df, 5, 300, 30, limit)
        for limit in (1000, 10)
    )
    assert (
        get_physical_plan(single_stage_df).count("MapInArrow"),
        get_physical_plan(two_stage_df).count("MapInArrow"),
    ) == (1, 2)
    assert dict(two_stage_df.collect()) == dict(single_stage_df.collect()) != {}


def test_shingle_token_collision_does_not_drop_links(spark):
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(str(word)) for word in range(3_000_000)],
        dtype=np.uint64,
    )
    tokens = (hashes >> 32 << 32) + hashes.astype(np.uint32) % (
        4 * spark.sparkContext.defaultParallelism
    )
    order = np.argsort(tokens)
    word_a, word_b = order[np.flatnonzero(np.diff(tokens[order]) == 0)[0] :][:2]
    rows = [
        (1, f"{word_a} {word_b} a b"),
        (2, f"{word_a} {word_b} a b c"),
        (3, f"{word_a}"),
        (4, f"{word_b}"),
    ]
    classes_df = near_duplicate_classes(
        create_documents_df(spark, rows), similarity=SimilarityConfig(shingle_words=1)
    )
    assert_rows(
        classes_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 900)]]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(
            make_df(spark, "a bigint, b bigint", edges * 2 + [(-1, -1)])
        ),
        expected.items(),
    )
