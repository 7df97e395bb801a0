"""Test URL rules, and the character n-gram models against a reference Witten-Bell model. All URLs are synthetic."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.llm.queries import URL_RULES
from faultline.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.comparison import assert_rows, make_df, session_with_limits
from tests.llm.corpora import (
    assert_no_python_udfs,
    get_physical_plan,
    with_clashing_columns,
)

TOPIC_WORDS = {
    ALLOW: "library science garden history recipe".split(),
    BLOCK: "casino bonus pills jackpot win".split(),
}


def create_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string", rows).repartition(3)
    )


def generate_urls(verdict, domain, count):
    rng = random.Random(verdict + domain)
    words = (rng.choices(TOPIC_WORDS[verdict], k=3) for _ in range(count))
    return [f"https://{a}-{b}.{domain}/{c}/{rng.randrange(999)}" for a, b, c in words]


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://com/de/", "com", "/de/", "com/de/"),
        (
            "http://É.example.com/fr/\n😀?u=http://example.org/es/",
            "É.example.com",
            "/fr/\n😀",
            "com/fr/",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None),
        (
            "http://example.net/" + "long" * 50_000,
            "example.net",
            "/" + "long" * 50_000,
            None,
        ),
        *[(url, "", "", None) for url in ("example.org/es/", "", None, None)],
    ]
    classified_df = classify_urls(
        create_pages_df(
            spark, [(None if url is None else 1, url) for url, *_ in cases]
        ),
        URL_RULES,
    )
    assert_rows(
        classified_df.select("host", "path", "rule"), [case[1:] for case in cases]
    )
    verdicts_by_rule = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES} | {
        None: {ALLOW, BLOCK}
    }
    assert all(
        row.verdict in verdicts_by_rule[row.rule] and math.isfinite(row.score)
        for row in classified_df.collect()
    )
    assert_no_python_udfs(classified_df)


def test_unmatched_urls_fall_back_to_model(spark):
    matched_urls = generate_urls(ALLOW, "a.example", 300) + generate_urls(
        BLOCK, "b.example", 60
    )
    unmatched_urls = generate_urls(ALLOW, "test", 100) + generate_urls(
        BLOCK, "test", 100
    )
    rules = [UrlRule(ALLOW, "a.example", "/"), UrlRule(BLOCK, "b.example", "/")]
    predictions = (
        classify_urls(
            create_pages_df(spark, list(enumerate(unmatched_urls + matched_urls))),
            rules,
        )
        .filter("rule IS NULL")
        .collect()
    )
    assert len(predictions) == 200
    assert (
        sum(
            row.verdict == (ALLOW if row.page_id < 100 else BLOCK)
            for row in predictions
        )
        >= 195
    )


def test_scores_match_reference_witten_bell_model(any_spark):
    rows = [
        (url, verdict)
        for verdict in TOPIC_WORDS
        for url in generate_urls(verdict, "example", 40)
    ]
    examples_df = make_df(any_spark, "url string, verdict string", rows)
    training_rows = (
        examples_df.filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0)
        .distinct()
        .collect()
    )

    def extract_ngrams(url):
        padded = "\x02" * 3 + url.removeprefix("https://") + "\x03"
        return [
            ([padded[i - length : i] for length in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    counts = {verdict: defaultdict(Counter) for verdict in TOPIC_WORDS}
    for url, verdict in training_rows:
        for contexts, character in extract_ngrams(url):
            for context in contexts:
                counts[verdict][context][character] += 1

    def compute_probability(verdict, contexts, character):
        probability = 1 / 256
        for context in contexts:
            class_counts, combined_counts = (
                counts[verdict][context],
                counts[ALLOW][context] + counts[BLOCK][context],
            )
            discounted_probs = {
                char: n / (class_counts.total() + len(class_counts))
                for char, n in class_counts.items()
                if combined_counts[char] > 1
            }
            probability = (
                discounted_probs.get(character, 0)
                + (1 - sum(discounted_probs.values())) * probability
            )
        return probability

    def score_url(url):
        log_ratios = [
            math.log(
                compute_probability(BLOCK, *ngram) / compute_probability(ALLOW, *ngram)
            )
            for ngram in extract_ngrams(url)
        ]
        return sum(log_ratios) / len(log_ratios)

    urls = [
        "https://casino-garden.example/win/7",
        "https://ünseen.test/😀",
        "",
        rows[0][0],
    ]
    classified_df = classify_urls(
        create_pages_df(any_spark, list(enumerate(urls))),
        [],
        fit_url_model(examples_df, max_context=3),
    )
    assert dict(classified_df.select("page_id", "score").collect()) == pytest.approx(
        dict(enumerate(map(score_url, urls)))
    )


def test_large_model_keeps_all_repeated_ngrams(spark):
    rng = random.Random(0)
    paths = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=50))
        for _ in range(1200)
    ]
    rows = [
        (f"https://example.test/{path}/{path}", BLOCK if i % 2 else ALLOW)
        for i, path in enumerate(paths)
    ]
    examples_df = make_df(spark, "url string, verdict string", rows)
    counts = Counter()
    for url, _ in examples_df.filter(
        F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ).collect():
        padded = "\x02" * 5 + url.removeprefix("https://") + "\x03"
        counts.update(
            padded[i - length : i + 1]
            for i in range(5, len(padded))
            for length in range(6)
        )
    repeated_ngrams = {ngram for ngram, count in counts.items() if count > 1}
    model_ngrams = (
        fit_url_model(examples_df)
        .contexts.select("context", F.explode(F.map_keys("next")))
        .collect()
    )
    assert len(model_ngrams) == len(repeated_ngrams) > 100_000
    assert {
        context + character for context, character in model_ngrams
    } == repeated_ngrams


def test_shuffle_join_fallback_matches_broadcast_join(spark):
    urls = generate_urls(ALLOW, "a.example", 200) + generate_urls(
        BLOCK, "b.example", 60
    )
    urls += generate_urls(ALLOW, "test", 50) + generate_urls(BLOCK, "test", 50) * 2
    urls += [
        None,
        "",
        "https://ünseen.test/\n😀",
        "http://example.net/" + "long" * 5000,
    ]
    rules = [UrlRule(ALLOW, "a.example", "/"), UrlRule(BLOCK, "b.example", "/")]
    sessions = spark, session_with_limits(spark, broadcast_bytes=1000)
    broadcast_df, shuffled_df = (
        classify_urls(create_pages_df(session, list(enumerate(urls))), rules)
        for session in sessions
    )
    assert "BroadcastHashJoin [context" in get_physical_plan(broadcast_df)
    assert "BroadcastHashJoin [context" not in get_physical_plan(shuffled_df)
    assert_no_python_udfs(shuffled_df)
    expected = sorted(broadcast_df.collect())
    actual = sorted(shuffled_df.collect())
    assert {row.verdict for row in expected if row.rule is None} == {ALLOW, BLOCK}
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-9
    )


def test_model_allows_all_urls_without_blocked_examples(spark):
    rows = list(
        enumerate(
            generate_urls(ALLOW, "example.org", 30) + generate_urls(BLOCK, "test", 5)
        )
    )
    assert_rows(
        classify_urls(create_pages_df(spark, rows), URL_RULES)
        .groupBy("verdict")
        .count(),
        [(ALLOW, 35)],
    )
    assert classify_urls(create_pages_df(spark, []), URL_RULES).isEmpty()
