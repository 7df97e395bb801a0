"""Test language identification: Viterbi against exhaustive search, synthetic-language spans and held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest

from faultline.llm import queries
from faultline.llm.corpus import load_table
from faultline.llm.language_id import (
    filter_languages,
    fit_language_model,
    identify_languages,
    viterbi,
)
from tests.comparison import assert_rows, make_df
from tests.llm.corpora import (
    assert_columns_untouched,
    create_documents_df,
    make_edge_case_documents,
)

SYLLABLES = {
    "aa": "ka lo mi tu né".split(),
    "bb": "sch ung er heit ör".split(),
    "cy": "до бр ый ст ве".split(),
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def create_labelled_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 50, seed), language)
        for language in SYLLABLES
        for seed in range(1, 60)
    ]
    edge_case_rows = [
        (None, generate_language_text("aa", 5), "aa"),
        (1, None, "zz"),
        (2, "unlabelled", None),
    ]
    return fit_language_model(
        create_labelled_df(spark, rows + edge_case_rows), docs_per_language=30
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    priors = np.log([0.5, 0.3, 0.2])
    doc_lengths = rng.integers(0, 7, 40)
    scores = rng.normal(0, 2, (doc_lengths.sum(), 3))
    paths = viterbi(scores, doc_lengths, priors, 1.5)
    split_indices = np.cumsum(doc_lengths)[:-1]
    for doc_scores, path in zip(
        np.split(scores, split_indices), np.split(paths, split_indices)
    ):
        path_scores = {
            candidate: priors[candidate[0]]
            + doc_scores[range(len(doc_scores)), candidate].sum()
            - 1.5 * np.count_nonzero(np.diff(candidate))
            for candidate in product(range(3), repeat=len(doc_scores))
            if candidate
        }
        assert tuple(path) == max(path_scores, key=path_scores.get, default=())


def word_by_word(scores, priors, switch_penalty):
    path_scores, backpointers = priors + scores[0], []
    for word_scores in scores[1:]:
        backpointers.append(
            np.where(
                path_scores >= path_scores.max() - switch_penalty,
                np.arange(len(priors)),
                path_scores.argmax(),
            )
        )
        path_scores = (
            np.maximum(path_scores, path_scores.max() - switch_penalty) + word_scores
        )
    path = [path_scores.argmax()]
    for previous_states in reversed(backpointers):
        path.append(previous_states[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("stride", [1, 7, 256])
@pytest.mark.parametrize("evidence", [0.05, 0.5, 3.0])
def test_strided_viterbi_matches_single_pass_on_long_texts(stride, evidence):
    rng = np.random.default_rng(1)
    priors = np.log([0.5, 0.3, 0.2])
    doc_lengths = np.array([3000, 1, 257, 1500])
    scores = rng.normal(0, evidence, (doc_lengths.sum(), 3))
    split_indices = np.cumsum(doc_lengths)[:-1]
    expected = np.concatenate(
        [
            word_by_word(doc_scores, priors, 4.0)
            for doc_scores in np.split(scores, split_indices)
        ]
    )
    assert (
        viterbi(scores, doc_lengths, priors, 4.0, stride).tolist() == expected.tolist()
    )


def test_mixed_language_spans_have_correct_character_offsets(spark, model):
    text_with_loanword = f"{generate_language_text('aa', 10)} {generate_language_text('bb', 1)} {generate_language_text('aa', 9)}"
    segments = [
        ("aa", text_with_loanword),
        ("cy", generate_language_text("cy", 1)),
        ("bb", generate_language_text("bb", 9)),
    ]
    text = "😀 42 " + " --\n".join(segment for _, segment in segments)
    row = identify_languages(create_documents_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(20 / 30))


def test_edge_case_rows_get_trained_language_or_undetermined(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "12 + 3 × 4 ½ 😀"),
        (2, "日本語のみ"),
        (
            3,
            f"{generate_language_text('aa', 3000)} {generate_language_text('bb', 30_000)}",
        ),
    ]
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_rows(predictions_df.selectExpr("doc_id", "lang_pred = 'und'"), expected)
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert model.languages == ("aa", "bb", "cy")
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    assert (
        rows_by_id[1][1:] == ("und", 0, [])
        and rows_by_id[2].score == 0
        and rows_by_id[3].lang_pred == "bb"
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_filter_keeps_known_and_requested_languages(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_language_text("aa", 9)),
            (2, generate_language_text("cy", 9)),
            (3, "日本語のみ"),
            (4, "1234"),
            (5, None),
        ],
    )
    filtered_df = filter_languages(docs_df, model)
    assert_rows(filtered_df.select("doc_id"), [(1,), (2,)])
    assert_columns_untouched(filtered_df, docs_df)
    assert_rows(
        filter_languages(docs_df, model, wanted=["cy"]).select("doc_id"), [(2,)]
    )

    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert_rows(
        identify_languages(docs_df, empty_model).drop("doc_id").distinct(),
        [("und", 0, [])],
    )
    assert_rows(
        filter_languages(docs_df, empty_model).select("doc_id"), [(1,), (2,), (3,)]
    )


def test_held_out_accuracy_exceeds_threshold(spark, fleet_dir):
    predictions_df = queries.document_languages(spark, fleet_dir).join(
        load_table(spark, fleet_dir, "documents"), "doc_id"
    )
    held_out_df = predictions_df.filter("held_out AND text IS NOT NULL")
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
