"""Test license scanning against a brute-force search with every rule. All license statements are synthetic."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faultline.llm.license_rules import SIGNATURES, Signature
from faultline.llm.licenses import scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_no_python_udfs,
    create_documents_df,
    make_edge_case_documents,
    reference_words,
    get_physical_plan,
    generate_text,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0. All rights reserved.": ["all-rights-reserved", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "Tous droits réservés": ["all-rights-reserved"],
    "GPLv2, or at your option AGPL-3.0": ["agpl-3", "gpl-2"],
    "This is not licensed under the MIT license, and not in the public domain.": [],
    "Ein Auto mit Lizenz. Submit license plates under the summit license.": [],
}


def brute_force(text, rules):
    normalized_text = " ".join(reference_words(text))
    matches = [
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        )
    ]
    maximal_matches = [
        a
        for a in matches
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in matches)
    ]
    resolved_matches = [
        a
        for a in maximal_matches
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in maximal_matches)
    ]
    return sorted(matches), sorted(
        match for match in resolved_matches if rules[match[2]].label
    )


def assert_scan_matches_brute_force(spark, texts, rules):
    for row in scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), rules
    ).collect():
        actual = [match[:3] for match in row.matches], [
            match[:3] for match in row.detections
        ]
        assert actual == brute_force(texts[row.doc_id], rules)


def generate_rule_examples(rule):
    examples = set()

    @settings(
        max_examples=12,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern, fullmatch=True))
    def collect_examples(text):
        examples.add(text)

    collect_examples()
    return sorted(examples)


def test_assigns_expected_labels_to_license_statements(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, list(enumerate(LICENSE_STATEMENTS)))
    )
    assert_rows(
        scanned_df.select("doc_id", "labels"), enumerate(LICENSE_STATEMENTS.values())
    )
    assert all(
        0 < row.score <= 1 if row.labels else row.score == 0
        for row in scanned_df.collect()
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    examples = {rule: generate_rule_examples(rule) for rule in SIGNATURES}
    assert len(examples) > 250
    for rule, texts in examples.items():
        assert all(
            text.split(" ") == reference_words(text)
            and {*text.split()} & {*rule.keywords}
            for text in texts
        ), rule
    assert_scan_matches_brute_force(
        spark, ["; ".join(texts) for texts in examples.values()], SIGNATURES
    )


def test_resolves_overlapping_matches_by_containment_then_priority(spark):
    patterns = [
        "w0 w1",
        "w1 w2",
        "w2 w0 w1 w2",
        "w1",
        "w0(?: w0)+",
        "w1 w2",
        "w2 w2 w1",
    ]
    rules = [
        Signature(f"l{n}" if n < 6 else None, (pattern[:2],), pattern, 0.5)
        for n, pattern in enumerate(patterns)
    ]
    assert_scan_matches_brute_force(
        spark, [generate_text(seed, 200, vocabulary=3) for seed in range(20)], rules
    )


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(1, 50_000) + " CC-BY-NC," * 20_000),
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    expected = [
        (doc_id, len(reference_words(text)), 20_000 * (doc_id == 1))
        for doc_id, text in rows
    ]
    assert_rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(detections)"), expected
    )
    assert_no_python_udfs(scanned_df)
    assert "hashpartitioning" not in get_physical_plan(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
