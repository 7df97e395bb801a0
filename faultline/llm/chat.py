"""Render chat logs as training text, dropping snapshots that are prefixes of longer conversations.

Services often log the full conversation after every turn. A rolling hash over the turns identifies each prefix of
each conversation, and an anti-join keeps the conversations whose full hash matches no proper prefix. Deduplication
uses only digests, so the text is shuffled once. Long conversations are split into ranges and parts, so no
conversation has to fit in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.expressions import let
from faultline.llm.stages import checkpoint_and_compact
from faultline.llm.texts import text_or_empty
from faultline.operators.joins import attach_group_stats, fits_broadcast
from faultline.operators.ordering import with_running_totals

PART_CHARS = 1 << 22
UNKNOWN_ROLE = "unknown"

# The rolling hash has two independent 64-bit lanes. Each sums the hashes of every (position, turn digest) pair.
_LANES = ("lane_a", "lane_b")
_TURN_ORDER = ["unnumbered", "turn", "digest"]
_TURN_KEY = ["conv_id", *_TURN_ORDER]
# A single non-null join key lets the aggregated text be joined without another shuffle.
_PART_KEY = "concat_ws(':', coalesce(part, 0), conv_id) AS key"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the roles whose turns count towards the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def opening(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(F.lit(self.before_role), role, F.lit(self.after_role))

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return F.concat(self.opening(role), text, F.lit(self.after_text))


def format_chats(
    logs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates, the
    smallest id is kept. Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (identical conversations, including
    this one), ``text`` and ``loss_spans``: the ``[start, end)`` character ranges written by trained roles, including
    end-of-turn markers. Each turn is assigned to the part of ``part_chars`` characters in which it starts, so all
    but very long conversations produce one row with part 0. Turns are never split.

    Turn numbers are only a sort key: gaps are ignored, nulls sort last, and ties are broken by a digest of role
    and text. Duplicate rows count once. Null text becomes empty, a null role becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation whose id sorts last. Other columns are ignored. Empty input returns no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role")
    turns = logs.select(
        "conv_id", "turn", role, text_or_empty(F.col("text")).alias("text")
    ).withColumns(
        {
            "unnumbered": F.isnull("turn"),
            "digest": _turn_digest(F.col("role"), F.col("text")),
        }
    )
    positions = _assign_turn_positions(turns, template).withColumn(
        "part", F.expr(f"start div {part_chars}")
    )
    maximal = checkpoint_and_compact(_find_maximal_conversations(positions))
    parts = _build_part_metadata(positions, maximal).join(
        _collect_part_turns(turns, positions, maximal), "key"
    )
    rendered = F.transform(
        _sort_turns(F.col("turns")),
        lambda turn: template.render(turn["role"], turn["text"]),
    )
    text = F.array_join(rendered, "").alias("text")
    return parts.select("conv_id", "part", "n_turns", "n_copies", text, "loss_spans")


def _turn_digest(role: Column, text: Column) -> Column:
    return F.substring(
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16
    )


def _sort_turns(turns: Column) -> Column:
    """Sort collected turns by `_TURN_ORDER`. Digests do not compress, so they are recomputed for ties, not shuffled."""

    def with_sort_key(turn: Column, tied: Column) -> Column:
        digest = F.when(tied, _turn_digest(turn["role"], turn["text"]))
        payload = [turn[name].alias(name) for name in ("role", "text")]
        return F.struct(turn["turn"].isNull(), turn["turn"], digest, *payload)

    has_ties = F.size(F.array_distinct(turns["turn"])) < F.size(turns)
    return let(
        has_ties,
        lambda tied: F.sort_array(
            F.transform(turns, lambda turn: with_sort_key(turn, tied))
        ),
    )


def _assign_turn_positions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each distinct turn's index (``place``) and rendered character offsets, without its text."""
    role = F.col("role")
    metadata = turns.select(
        *_TURN_KEY,
        F.length(template.render(role, F.col("text"))).alias("chars"),
        F.when(
            role.isin(*template.trained_roles), F.length(template.opening(role))
        ).alias("opening"),
    )
    distinct = checkpoint_and_compact(metadata.distinct()).withColumn("one", F.lit(1))
    return checkpoint_and_compact(
        with_running_totals(
            distinct, ["one", "chars"], _TURN_ORDER, ["conv_id"]
        ).selectExpr(
            *_TURN_KEY,
            "one_before place",
            "chars_before start",
            "start + opening AS trained_from",
            "start + chars AS end",
        )
    )


def _find_maximal_conversations(positions: DataFrame) -> DataFrame:
    """Return the minimum ``conv_id`` and ``n_copies`` per distinct conversation that is not a prefix of another."""
    terms = {
        lane: F.xxhash64(F.lit(lane), "place", "digest").cast("decimal(20, 0)")
        for lane in _LANES
    }
    hashed = positions.withColumns(terms).select("conv_id", "place", *_LANES)
    cumulative = with_running_totals(hashed, _LANES, ["place"], ["conv_id"])
    prefix_hashes = (
        cumulative.filter("place > 0")
        .selectExpr(*[f"{lane}_before AS {lane}" for lane in _LANES])
        .distinct()
    )
    full_hashes = (
        hashed.groupBy("conv_id")
        .agg(*[F.sum(lane).alias(lane) for lane in _LANES])
        .groupBy(*_LANES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    return full_hashes.join(prefix_hashes, list(_LANES), "left_anti").select(
        "conv_id", "n_copies"
    )


def _build_part_metadata(positions: DataFrame, maximal: DataFrame) -> DataFrame:
    """Build all output columns except ``text`` for each part of a maximal conversation."""
    span = "if(trained_from IS NULL, NULL, struct(trained_from, end))"
    relative_span = (
        "span -> struct(span.trained_from - origin AS start, span.end - origin AS end)"
    )
    parts = positions.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.min("start").alias("origin"),
        F.expr(f"collect_list({span}) AS spans"),
    )
    joined = attach_group_stats(
        parts, maximal, ["conv_id"], salt_by=["part"], match_null_keys=True
    )
    loss_spans = f"transform(sort_array(spans), {relative_span}) AS loss_spans"
    return joined.filter("n_copies IS NOT NULL").selectExpr("*", _PART_KEY, loss_spans)


def _collect_part_turns(
    turns: DataFrame, positions: DataFrame, maximal: DataFrame
) -> DataFrame:
    """Collect distinct ``turns`` per part. Snapshots are dropped before the shuffle if ``maximal`` can be broadcast."""
    if fits_broadcast(maximal):
        turns = turns.join(
            F.broadcast(maximal.selectExpr("conv_id kept")),
            F.expr("conv_id <=> kept"),
            "left_semi",
        )
    later_parts = positions.filter("part > 0").select(*_TURN_KEY, "part")
    return (
        attach_group_stats(
            turns, later_parts, _TURN_KEY, salt_by=["digest"], match_null_keys=True
        )
        .groupBy(F.expr(_PART_KEY))
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns"))
    )
