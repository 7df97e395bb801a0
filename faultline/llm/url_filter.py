"""URL filtering by rules and, where no rule fits, by a ratio of character language models.

One variable-order Markov model is fitted to allowed URLs and one to blocked URLs, both with Witten-Bell smoothing.
A URL's score is how much likelier it is under the second, in nats per character, and it is blocked above a
threshold calibrated on held-out URLs. Fitting and scoring use built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.llm.texts import lower_ascii, text_or_empty
from faultline.operators.joins import (
    fits_broadcast,
    compute_salt,
    salted_join,
    salt_bitmask,
)
from faultline.operators.partitioning import get_cpu_bound_partition_count
from faultline.sources.storage import materialize

VERDICTS = ALLOW, BLOCK = "allow", "block"
MAX_CONTEXT = 5

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5
_BINS_PER_NAT = 200


class UrlRule(NamedTuple):
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and the score above which a URL is blocked.

    Attributes:
        contexts: One row per ``context``. ``next`` maps a character to each model's direct probability of it, and
            ``escape`` is the weight that each model leaves to the next shorter context.
        max_context: The length of the longest context.
        threshold: The calibrated score. It is infinite if the examples could not tell the verdicts apart.
    """

    contexts: DataFrame
    max_context: int
    threshold: float = math.inf


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every row. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest rule that fits decides; on a tie the one with the longer host, and then a block. Any other URL is
    judged by ``model``, by default one fitted to the URLs that the rules decide.

    A URL that is null or has no ``://`` has an empty host and path, and null is scored as empty. URLs of any length
    are scored whole, each distinct one once. Ids may be null or repeated, and other columns are ignored. No rows
    give no rows.
    """
    url = text_or_empty(column(url_col))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", part) for part in (1, 2)
    )
    rows = pages.select(
        column(id_col).alias("page_id"),
        url.alias("url"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
    ).withColumn("fitting", _longest_matching_rule(rules))
    model = model or fit_url_model(rows.select("url", "fitting.verdict"))

    salt = compute_salt("page_id")
    distinct = rows.groupBy("url").agg(salt_bitmask(salt))
    scores = _score_urls(distinct.withColumn("digest", F.sha2("url", 256)), model)
    scored = salted_join(
        rows.withColumn("digest", F.sha2("url", 256)), scores, ["digest"], salt
    )
    by_model = F.when(F.col("score") > model.threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fitting.verdict", by_model).alias("verdict")
    return scored.select("page_id", "host", "path", "fitting.rule", verdict, "score")


def fit_url_model(examples: DataFrame, max_context: int = MAX_CONTEXT) -> UrlModel:
    """Fit both models to the distinct rows of ``url`` and ``verdict``. Rows with a null in either are left out.

    A fifth of the URLs, chosen by hash, is held out to place the threshold where the two verdicts' error rates have
    the least sum. All n-grams of the others are counted, and every one that occurs at least twice is kept. So
    contexts are long only where the data supports it. The model is a stored table that grows with the examples.
    """
    labelled = materialize(examples.select("url", "verdict").dropna().distinct())
    held_out = F.pmod(F.xxhash64("url"), F.lit(_HOLDOUT_MODULUS)) == 0
    model = UrlModel(
        materialize(_fit_contexts(labelled.filter(~held_out), max_context)), max_context
    )
    scores = _score_urls(
        labelled.filter(held_out).withColumn("digest", F.sha2("url", 256)), model
    )
    # No probability is 0, so scores lie within a few hundred nats and the histogram is small.
    histogram = (
        scores.groupBy(F.floor(F.col("score") * _BINS_PER_NAT))
        .agg(*_verdict_counts())
        .collect()
    )
    return replace(model, threshold=_best_threshold(sorted(map(tuple, histogram))))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The ``rule`` and ``verdict`` that decide a row of ``host`` and ``path``, or null."""
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")
    ordered = sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    )
    choices = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in reversed(ordered)
    ]
    return F.coalesce(
        *choices, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _verdict_counts() -> list[Column]:
    return [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]


def _explode_ngrams(max_context: int) -> Column:
    """One row for each character of ``url`` after its scheme, and for its end, with the characters before it."""
    spelled = lower_ascii(F.regexp_replace("url", "^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    padded = F.concat(F.lit(_START * max_context), spelled, F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)
    ).alias("gram")


def _fit_contexts(examples: DataFrame, max_context: int) -> DataFrame:
    longest = (
        examples.select("verdict", _explode_ngrams(max_context))
        .groupBy("gram")
        .agg(*_verdict_counts())
    )
    contexts = F.array(*_ngram_contexts(max_context))
    grams = (
        longest.select(
            F.explode(contexts).alias("context"),
            F.expr("right(gram, 1) AS character"),
            *VERDICTS,
        )
        .groupBy("context", "character")
        .agg(*[F.sum(verdict).alias(verdict) for verdict in VERDICTS])
    )
    # Witten-Bell: every distinct character after a context counts once more, for the shorter context.
    same_context = Window.partitionBy("context")
    events = {
        f"{verdict}_events": F.greatest(
            F.expr(f"sum({verdict} + least({verdict}, 1))").over(same_context), F.lit(1)
        )
        for verdict in VERDICTS
    }
    kept = grams.withColumns(events).filter(F.col(ALLOW) + F.col(BLOCK) > 1)
    direct = F.struct(
        *[F.expr(f"{verdict} / {verdict}_events AS {verdict}") for verdict in VERDICTS]
    )
    escape = F.struct(
        *[
            F.expr(f"1 - sum({verdict}) / max({verdict}_events) AS {verdict}")
            for verdict in VERDICTS
        ]
    )
    following = F.map_from_entries(F.collect_list(F.struct("character", direct)))
    return kept.groupBy("context").agg(following.alias("next"), escape.alias("escape"))


def _ngram_contexts(max_context: int) -> list[Column]:
    """The contexts of a ``gram``'s last character, shortest first."""
    return [
        F.substring("gram", max_context - length + 1, length)
        for length in range(max_context + 1)
    ]


def _score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Replace the ``url`` of distinct rows, which carry its ``digest``, by its ``score``.

    The model is measured, one row per n-gram. If it fits the broadcast limit the characters are never shuffled.
    Otherwise each distinct n-gram is scored once and joined back under a salt, with a number standing for its URL.
    """
    keys = [name for name in urls.columns if name != "url"]
    dealt = urls.repartition(get_cpu_bound_partition_count(urls.sparkSession), "digest")
    score = F.avg("log_ratio").alias("score")
    entries = model.contexts.select("context", "escape", F.explode("next"))
    if fits_broadcast(entries.select("context", "escape.*", "key", "value.*")):
        return (
            _add_log_ratios_broadcast(
                dealt.select(*keys, _explode_ngrams(model.max_context)), model
            )
            .groupBy(*keys)
            .agg(score)
        )

    numbered = materialize(dealt.withColumn("number", F.monotonically_increasing_id()))
    steps = numbered.select("number", _explode_ngrams(model.max_context))
    salt = compute_salt("number")
    ratios = _add_log_ratios_shuffle(
        materialize(steps.groupBy("gram").agg(salt_bitmask(salt))), model
    )
    scores = (
        salted_join(steps, ratios.hint("merge"), ["gram"], salt)
        .groupBy("number")
        .agg(score)
    )
    return numbered.join(scores, "number").select(*keys, "score")


def _add_log_ratios_broadcast(steps: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``log_ratio`` of each row's ``gram`` without moving the row."""
    steps = steps.withColumns(dict.fromkeys(VERDICTS, F.lit(_UNSEEN_CHAR_PROBABILITY)))
    refined = {
        verdict: _interpolate_probability(F.col(verdict), _context_weights(), verdict)
        for verdict in VERDICTS
    }
    for context in _ngram_contexts(model.max_context):
        steps = (
            steps.withColumn("context", context)
            .join(F.broadcast(model.contexts), "context", "left")
            .withColumns(refined)
            .drop(*model.contexts.columns)
        )
    return steps.withColumn("log_ratio", F.log(F.col(BLOCK) / F.col(ALLOW)))


def _add_log_ratios_shuffle(grams: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``log_ratio`` to distinct rows of ``gram`` and `salts_in_use`, for a model of any size.

    Short contexts are shared by many n-grams, and the empty one by all, so the join is salted.
    """
    contexts = F.posexplode(F.array(*_ngram_contexts(model.max_context))).alias(
        "length", "context"
    )
    lookups = grams.select("gram", F.col("_salts").alias("url_salts"), contexts)
    salt = compute_salt("gram")
    # The planner underestimates tables that come from an explode, and would broadcast them without the hints.
    wanted = model.contexts.hint("merge").join(
        lookups.groupBy("context").agg(salt_bitmask(salt)), "context"
    )
    chains = (
        salted_join(lookups, wanted.hint("merge"), ["context"], salt)
        .groupBy("gram", "url_salts")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", _context_weights().alias("weights")))
            ).alias("chain")
        )
    )

    def probability(verdict: str) -> Column:
        return F.aggregate(
            "chain.weights",
            F.lit(_UNSEEN_CHAR_PROBABILITY),
            lambda last, own: _interpolate_probability(last, own, verdict),
        )

    log_ratio = F.log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
    return chains.select("gram", log_ratio, F.col("url_salts").alias("_salts"))


def _context_weights() -> Column:
    """What a joined context says of a ``gram``'s last character: its ``direct`` probability, and the ``escape``."""
    return F.expr("struct(next[right(gram, 1)] AS direct, escape)")


def _interpolate_probability(shorter: Column, weights: Column, verdict: str) -> Column:
    """A character's probability after a context, from that after the next shorter one."""
    return (
        F.coalesce(weights["direct"][verdict], F.lit(0))
        + F.coalesce(weights["escape"][verdict], F.lit(1)) * shorter
    )


def _best_threshold(histogram: list[tuple[int, int, int]]) -> float:
    """From sorted bins with their allowed and blocked counts, the best score to cut at; midway in a gap."""
    bins, allowed, blocked = zip(*histogram) if histogram else ((), (), ())
    n_allowed, n_blocked = sum(allowed), sum(blocked)
    best_gain, threshold = 0, math.inf
    for below, above, passed, missed in zip(
        bins, bins[1:], accumulate(allowed), accumulate(blocked)
    ):
        gain = passed * n_blocked - missed * n_allowed
        if gain > best_gain:
            best_gain = gain
            threshold = (below + 1 + above) / 2 / _BINS_PER_NAT
    return threshold
