"""An exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles ordered rarest first, two sets that meet the similarity threshold must share a shingle in their short
prefixes. Identical sets are deduplicated, and sets with the same size and prefix are grouped. The join and filters
run on groups; the remaining candidate pairs are expanded to their members and verified against the full sets.

`near_duplicate_links` verifies all candidate pairs and returns every link (a pair that meets the threshold). When
only clusters are needed, pairs that are already connected can be skipped. Each group is first compared with the
leader group of each token in its prefix, which connects a large cluster of near duplicates using a few pairs per
member. All candidate group pairs that span different clusters are then verified, so the final clusters are the
connected components of the full link graph.

Joins back to a set's duplicate rows and to a token's postings are salted. The other joins shuffle both sides, so
that adaptive query execution can split partitions skewed by a large group, leader or cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.llm.components import connected_components
from faultline.llm.shingles import (
    BUCKET_SHINGLES,
    COMMON_SHINGLE_THRESHOLD,
    MAX_DIRECT_BUCKETS,
    set_summary,
    shared_shingles,
    shingle_sets,
)
from faultline.llm.stages import checkpoint_and_compact, stored
from faultline.operators.joins import (
    explode_salts,
    fits_broadcast,
    compute_salt,
    salted_join,
    salt_bitmask,
)
from faultline.sources.storage import materialize

_SET_KEY_COLUMNS = ["set_key", "set_check"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, as a percentage.
        bucket_shingles: Approximate number of shingle occurrences counted per task. Does not affect results.
        common_from: Occurrence count at which a shingle is excluded from those tasks. Does not affect results.
        direct_buckets: Maximum number of such tasks for using one shuffle instead of two. Does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bucket_shingles: int = BUCKET_SHINGLES
    common_from: int = COMMON_SHINGLE_THRESHOLD
    direct_buckets: int = MAX_DIRECT_BUCKETS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def reached_by(self, overlap: str, size: str, other_size: str) -> Column:
        """Return whether sets with this overlap and these sizes meet the threshold. Arguments are SQL expressions."""
        return F.expr(
            f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"
        )


class NearDuplicateLinks(NamedTuple):
    """All near-duplicate pairs. Two rows form a pair if their shingle sets are identical or linked.

    Attributes:
        membership: ``doc_id``, ``n_shingles`` and ``set_id`` for every row. Rows with identical shingle sets share a
            ``set_id``, a struct whose ``id`` field is the smallest of their ids.
        links: One row per linked pair of sets: ``set_id``, a larger ``other_set_id`` and their ``jaccard`` similarity.
    """

    membership: DataFrame
    links: DataFrame


def near_duplicate_links(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> NearDuplicateLinks:
    """Find all links between distinct shingle sets and map each row to its set.

    Texts are compared as in `near_duplicate_classes`. Exact duplicates add no links, but the link count grows
    quadratically with the number of distinct, mutually similar sets.

    Null, empty and blank texts have a null ``set_id`` and no links. Ids may be null or non-unique, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces empty output.
    """
    rows = docs.select(_row_key(id_col, text_col), column(text_col).alias("text"))
    summaries, sets, members, shingles = _build_index(rows, similarity)
    row_sets = salted_join(
        summaries,
        sets.selectExpr(*_SET_KEY_COLUMNS, "name AS set_id", "_salts"),
        _SET_KEY_COLUMNS,
        compute_salt("name"),
    )
    jaccard = F.expr(
        "size(array_intersect(own, others)) / size(array_union(own, others))"
    )
    links = _verify_pairs(
        _all_pairs(members, similarity), shingles, similarity, jaccard
    )
    return NearDuplicateLinks(
        row_sets.selectExpr("name.id doc_id", "size n_shingles", "set_id"),
        links.toDF("set_id", "other_set_id", "jaccard"),
    )


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Assign each row to a cluster: its connected component in the near-duplicate graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (whether the row
    sorts first in its cluster). Texts are split on ASCII whitespace with A-Z lowercased and are never truncated.
    Shingles are compared by their 64-bit hashes.

    A null, empty or blank text has no shingles and forms its own cluster. Ids are only used to label clusters: null
    ids sort last, sharing an id does not link rows, and duplicate rows get the same result.
    Other columns are ignored. Empty input produces empty output.
    """
    clusters = _assign_classes(
        docs.select(_row_key(id_col, text_col), column(text_col).alias("text")),
        similarity,
    )
    return clusters.selectExpr(
        "name.id doc_id",
        "size n_shingles",
        "head.id component_id",
        "name = head AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` flags as kept, preserving all columns regardless of name."""
    rows = docs.select(
        _row_key(id_col, text_col),
        column(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    duplicate_keys = (
        _assign_classes(rows.drop("row"), similarity)
        .filter("name != head")
        .select("name")
    )
    return _join_by_row_key(rows, duplicate_keys, "left_anti").select("row.*")


def _row_key(id_col: str, text_col: str) -> Column:
    """Build the row key (``name``) from the id and text hash. Keys sort by id, with nulls last."""
    doc_id = column(id_col)
    text_hash = F.xxhash64(column(text_col))
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        text_hash.alias("text_hash"),
    ).alias("name")


def _join_by_row_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join rows to row keys, broadcasting the keys if their measured size allows it to avoid shuffling the texts."""
    lookup = materialize(
        keys.withColumns(
            {"id": F.col("name.id"), "text_hash": F.col("name.text_hash")}
        ).drop("name")
    )
    join_condition = F.expr("name.id <=> id AND name.text_hash = text_hash")
    return rows.join(
        F.broadcast(lookup) if fits_broadcast(lookup) else lookup, join_condition, how
    )


def _assign_classes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster (``name``, ``text``) rows. Return ``name``, set ``size`` and ``head``, the cluster's smallest row key."""
    summaries, sets, members, shingles = _build_index(rows, similarity)
    labels = _cluster_members(members, shingles, similarity).toDF("name", "head")
    roots = sets.join(labels, "name", "left").selectExpr(
        *_SET_KEY_COLUMNS, "coalesce(head, name) AS head", "_salts"
    )
    clusters = salted_join(
        summaries.select("name", "size", *_SET_KEY_COLUMNS),
        roots,
        _SET_KEY_COLUMNS,
        compute_salt("name"),
    )
    return clusters.selectExpr("name", "size", "coalesce(head, name) AS head")


def _build_index(
    rows: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return per-row set summaries, the distinct sets, the candidate sets and the candidates' shingles."""
    width = similarity.shingle_words
    text = F.col("text").cast("string")
    summaries = stored(
        rows.select("name", set_summary(text, width).alias("set")).select(
            "name", "set.*"
        ),
        "sets",
    )
    salt = compute_salt("name")
    sets = checkpoint_and_compact(
        summaries.filter("size > 0")
        .groupBy(*_SET_KEY_COLUMNS, "size", "slack")
        .agg(F.min("name").alias("name"), salt_bitmask(salt))
    )
    limits = (
        similarity.bucket_shingles,
        similarity.common_from,
        similarity.direct_buckets,
    )
    shared = shared_shingles(rows.select(text), summaries, width, *limits)
    members = checkpoint_and_compact(
        _with_prefixes(sets.join(shared, "set_key"), similarity)
    )

    texts = _join_by_row_key(rows, members.selectExpr("member AS name"), "left_semi")
    shingles = stored(
        texts.select("name", shingle_sets(text, width).alias("shingles")).distinct(),
        "shingles",
    )
    return summaries, sets, members, shingles


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set with enough shared shingles to meet the threshold as a ``member`` with its prefix and group.

    ``reach`` is an upper bound on a set's overlap with any other set. Shingles unique to the set sort first and
    cannot match, so they only shorten the prefix.
    """
    min_overlap = f"(({similarity.percent} * size + 99) div 100)"
    return (
        sets.withColumn("reach", F.expr("size(tokens) + slack"))
        .filter(f"reach >= {min_overlap}")
        .selectExpr(
            "name AS member",
            "size",
            "reach",
            f"slice(tokens, 1, reach - {min_overlap} + 1) AS prefix",
        )
        .withColumn("group", F.xxhash64("size", "reach", "prefix"))
    )


def _cluster_members(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each ``member`` with its ``component``, the smallest member of its cluster."""
    leader_links = _verify_pairs(
        _leader_pairs(members, similarity), shingles, similarity
    )
    clustered = checkpoint_and_compact(
        _merge_components(
            members.withColumn("component", F.col("member")), leader_links
        )
    )
    cross_cluster_links = _verify_pairs(
        _pairs_across_classes(clustered, similarity), shingles, similarity
    )
    merged = _merge_components(
        clustered, cross_cluster_links.select("component", "other_component")
    )
    return merged.select("member", "component")


def _postings(groups: DataFrame) -> DataFrame:
    """Explode prefixes to one row per token. ``reach`` becomes the maximum overlap if that token is the first match."""
    postings = groups.select("*", F.posexplode("prefix").alias("place", "token"))
    return postings.withColumn("reach", F.expr("least(reach - place, size)")).drop(
        "prefix", "place"
    )


def _leader_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``member`` with the first member (``other``) of its own group and of each prefix token's leader group.

    A token's leader is the group with the fewest unshared shingles; ties go to the group whose rarest shared shingle
    is most frequent. This favours the original document from which many near duplicates were derived.
    """
    groups = members.groupBy("group", "size", "reach", "prefix").agg(
        F.min("member").alias("first")
    )
    rank = F.expr("struct(size - reach AS unshared, -prefix[0] AS rarity, first, size)")
    postings = _postings(groups.withColumn("rank", rank))
    salt = compute_salt("group")
    leaders = postings.groupBy("token").agg(
        F.min(F.struct("rank", "reach")).alias("leader"), salt_bitmask(salt)
    )
    group_pairs = (
        salted_join(postings.drop("rank"), leaders, ["token"], salt)
        .filter(
            similarity.reached_by(
                "least(reach, leader.reach)", "size", "leader.rank.size"
            )
        )
        .selectExpr("group", "leader.rank.first AS other")
        .union(groups.select("group", "first"))
        .distinct()
    )
    return (
        members.select("group", "member")
        .join(group_pairs, "group")
        .filter("member != other")
        .drop("group")
    )


def _pairs_across_classes(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster (``member``, ``other``) pairs that pass the prefix, length and positional filters.

    The smaller set of a pair is indexed only on the prefix tokens needed to match a set of the same size. Probes
    are first joined to one summary per token and cluster, so pairs within a cluster are never generated.
    """
    postings = _postings(
        checkpoint_and_compact(
            members.select("group", "component", "size", "reach", "prefix").distinct()
        )
    )
    inverted_index = postings.filter(
        similarity.reached_by("reach", "size", "size")
    ).select(
        "token",
        compute_salt("group").alias("salt"),
        *[
            F.col(name).alias(f"other_{name}")
            for name in ("group", "component", "size", "reach")
        ],
    )
    summaries = inverted_index.groupBy("token", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
        salt_bitmask(F.col("salt")),
    )
    may_match = F.expr("size >= other_size") & similarity.reached_by(
        "least(reach, other_reach)", "size", "other_size"
    )
    group_pairs = (
        postings.join(summaries, "token")
        .filter(F.expr("component != other_component") & may_match)
        .select(*postings.columns, "other_component", explode_salts().alias("salt"))
        .join(inverted_index, ["token", "other_component", "salt"])
        .filter(may_match)
        .select("group", "component", "other_group", "other_component")
        .distinct()
    )
    left = members.select("group", "component", "member")
    right = left.toDF("other_group", "other_component", "other")
    pairs = group_pairs.join(left, ["group", "component"]).join(
        right, ["other_group", "other_component"]
    )
    return pairs.select("member", "other", "component", "other_component")


def _all_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all distinct candidate pairs within and across groups, with ``member`` less than ``other``."""
    membership = members.select("group", "member")
    intra_group = (
        membership.join(membership.toDF("group", "other"), "group")
        .filter("member < other")
        .drop("group")
    )
    cross_group = _pairs_across_classes(
        members.withColumn("component", F.col("group")), similarity
    )
    return intra_group.union(
        cross_group.selectExpr("least(member, other)", "greatest(member, other)")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    *metrics: Column,
) -> DataFrame:
    """Keep pairs whose full sets (``own`` and ``others``) meet the threshold, adding ``metrics`` over those sets."""
    with_sets = pairs.join(shingles.toDF("member", "own"), "member").join(
        shingles.toDF("other", "others"), "other"
    )
    meets_threshold = similarity.reached_by(
        "size(array_intersect(own, others))", "size(own)", "size(others)"
    )
    return with_sets.filter(meets_threshold).select(*pairs.columns, *metrics)


def _merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links`` and relabel their members."""
    merged = members.join(
        connected_components(links).toDF("component", "merged"), "component", "left"
    )
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
