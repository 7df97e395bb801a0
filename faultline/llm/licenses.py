"""Scanning documents for license statements with ordered signature rules. It uses built-in functions only.

A text is reduced to its plain words. Only the rules whose keyword is among them run their regular expression, so a
document without license words costs one pass however many rules there are. Overlapping matches are then resolved by
containment and by priority. Each row is scanned where it lies, in time linear in its length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column, string_array_literal
from faultline.llm.expressions import let
from faultline.llm.license_rules import SIGNATURES, Signature
from faultline.llm.texts import plain_words

_RULES_TYPE = "array<struct<label: string, keywords: array<string>, pattern: string, confidence: double, rule: int>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Signature] = SIGNATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the license statements in every whole text. An earlier rule has priority over a later one.

    Returns ``doc_id``, ``n_words``, ``matches``, ``detections``, ``labels`` and ``score``. A match covers the words
    ``[first_word, end_word)`` and has the number of its ``rule``, a ``label`` and a ``confidence``. The detections
    are the matches that lie inside no longer match and then overlap no other such match of an earlier rule. A rule
    without a label only suppresses others. ``labels`` are the detections' distinct labels in sorted order, and
    ``score`` is their highest confidence, or 0.

    A null or empty text has no words and no matches. Each row is scanned alone, so ids may be null or repeated.
    Other columns are ignored. No rows give no rows.
    """
    words = docs.select(
        column(id_col).alias("doc_id"), plain_words(column(text_col)).alias("words")
    )
    matched = words.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        let(F.col("words"), lambda found: _find_matches(found, rules)).alias("matches"),
    )
    outermost = _drop_suppressed(F.col("matches"), _is_contained_in)
    detections = F.filter(
        _drop_suppressed(outermost, _overlaps_higher_priority),
        lambda match: match["label"].isNotNull(),
    )
    return matched.withColumn("detections", detections).selectExpr(
        "*",
        "sort_array(array_distinct(detections.label)) AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def _find_matches(words: Column, rules: Sequence[Signature]) -> Column:
    """All matches of all rules, ordered by their first word. One rule's matches do not overlap."""
    whole_words = [
        rule._asdict()
        | {"pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])", "rule": number}
        for number, rule in enumerate(rules)
    ]
    # As one constant rather than an expression each, hundreds of rules leave the plan small.
    table = F.from_json(F.lit(json.dumps(whole_words)), _RULES_TYPE)
    keywords = string_array_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )

    def search(present: Column) -> Column:
        def in_line(line: Column) -> Column:
            firing = F.filter(
                table,
                lambda r: F.arrays_overlap(r["keywords"], present)
                & F.rlike(line, r["pattern"]),
            )
            return F.sort_array(
                F.flatten(
                    F.transform(firing, lambda rule: _find_rule_matches(line, rule))
                )
            )

        return F.when(
            F.size(present) > 0, let(F.array_join(words, " "), in_line)
        ).otherwise(F.array())

    return let(F.array_intersect(words, keywords), search)


def _find_rule_matches(line: Column, rule: Column) -> Column:
    """One rule's matches. They are marked with brackets, which no word contains, and the marked words counted."""

    def match(first: Column, last: Column) -> Column:
        details = [rule[name].alias(name) for name in ("rule", "label", "confidence")]
        return F.struct(
            first.alias("first_word"), (last + 1).alias("end_word"), *details
        )

    def between_brackets(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - 1)
        firsts = F.filter(places, lambda place: words[place].startswith("<"))
        return F.zip_with(
            firsts, F.filter(places, lambda place: words[place].endswith(">")), match
        )

    return let(
        F.split(F.regexp_replace(line, rule["pattern"], F.lit("<$0>")), " "),
        between_brackets,
    )


def _match_length(match: Column) -> Column:
    return match["end_word"] - match["first_word"]


def _is_contained_in(match: Column, other: Column) -> Column:
    covered = (other["first_word"] <= match["first_word"]) & (
        match["end_word"] <= other["end_word"]
    )
    return covered & (_match_length(other) > _match_length(match))


def _overlaps_higher_priority(match: Column, other: Column) -> Column:
    overlap = (other["first_word"] < match["end_word"]) & (
        match["first_word"] < other["end_word"]
    )
    return overlap & (other["rule"] < match["rule"])


def _drop_suppressed(
    ordered: Column, suppressed_by: Callable[[Column, Column], Column]
) -> Column:
    """Drop the matches that an overlapping one suppresses.

    Overlapping matches start less than the longest match apart, and each rule starts at most one match per word.
    That bounds how far apart they are in the order, so a match is compared with its neighbours only.
    """

    def sift(matches: Column) -> Column:
        def among_neighbours(reach: Column) -> Column:
            def stays(match: Column, place: Column) -> Column:
                neighbours = F.slice(
                    matches, F.greatest(place - reach, F.lit(0)) + 1, 2 * reach + 1
                )
                return ~F.exists(neighbours, lambda other: suppressed_by(match, other))

            return F.filter(matches, stays)

        longest = F.array_max(F.transform(matches, _match_length)).cast("bigint")
        reach = F.least(
            longest * F.size(F.array_distinct(matches["rule"])), F.size(matches)
        )
        return let(reach.cast("int"), among_neighbours)

    return let(ordered, sift)
