"""Deterministic train/validation splits. Assignment depends only on ids, never on storage order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.hashing import seeded_bucket, seeded_digest
from faultline.functions.numbers import all_finite
from faultline.functions.quoting import quote_identifier
from faultline.limits import WINDOW_ROWS

TRAIN = "train"
VALIDATION = "validation"
UNASSIGNED = "unassigned"

VALIDATION_SHARE = 0.3
SEED = 20

_SHARE_BUCKETS = 10_000
_DIGITS_PER_PASS = 4
_DIGEST_DIGITS = 32


def train_val_split(
    df: DataFrame,
    id_col: str,
    fraction: float = VALIDATION_SHARE,
    seed: int = SEED,
    exact: bool = False,
) -> DataFrame:
    """Add ``split``: 'validation' for a fraction of the ids, 'train' for the rest, 'unassigned' for a null id.

    By default each id is assigned independently by hash, so the fraction is approximate and adding rows never
    reassigns existing ones. With ``exact``, the ``ceil(fraction * n)`` unique ids with the lowest digests form
    the validation set. The rows are not shuffled.
    """
    if exact:
        digest = seeded_digest(id_col, seed)
        is_validation = digest < _find_digest_threshold(
            df.select(digest.alias("digest")).dropna(), Fraction(str(fraction))
        )
    else:
        is_validation = seeded_bucket(id_col, seed, _SHARE_BUCKETS) < round(
            fraction * _SHARE_BUCKETS
        )
    split = (
        F.when(F.isnull(quote_identifier(id_col)), UNASSIGNED)
        .when(is_validation, VALIDATION)
        .otherwise(TRAIN)
    )
    return df.withColumn("split", split)


def _find_digest_threshold(digests: DataFrame, fraction: Fraction) -> str:
    """Return a threshold string that exactly the requested fraction of digests sorts below.

    Uses radix selection. Each pass extends the prefix by up to four digits, collects at most 65,536 bucket
    counts, and narrows to the bucket containing the target rank until that bucket is small enough to sort.
    """
    n_candidates = digests.count()
    rank = math.ceil(fraction * n_candidates)
    prefix = ""
    if rank == 0:
        return ""
    while (
        n_candidates > WINDOW_ROWS.of(digests.sparkSession)
        and len(prefix) < _DIGEST_DIGITS
    ):
        n_digits = min(_DIGITS_PER_PASS, math.ceil(math.log(n_candidates, 256)))
        bucket_counts = (
            digests.groupBy(F.substring("digest", 1, len(prefix) + n_digits))
            .count()
            .collect()
        )
        for prefix, n_candidates in sorted(bucket_counts):
            if rank <= n_candidates:
                break
            rank -= n_candidates
        digests = digests.filter(F.col("digest").startswith(prefix))
    if len(prefix) < _DIGEST_DIGITS:
        prefix = digests.orderBy("digest").limit(rank).agg(F.max("digest")).first()[0]
    return prefix + "0"


def summarize_splits(df: DataFrame, cols: Sequence[str], label_col: str) -> DataFrame:
    """Count complete rows, incomplete rows, classes and exclusive classes in the train and validation splits."""
    split = F.col("split")
    is_complete = all_finite(cols)
    per_class = df.groupBy(quote_identifier(label_col)).agg(
        *(
            F.count_if((split == name) & is_complete).alias(name)
            for name in (TRAIN, VALIDATION)
        ),
        *(
            F.count_if((split == name) & ~is_complete).alias(f"incomplete_{name}")
            for name in (TRAIN, VALIDATION)
        ),
    )

    def build_summary(split_name: str, other_split: str) -> Column:
        return F.struct(
            F.lit(split_name).alias("split"),
            F.expr(f"coalesce(sum({split_name}), 0)").alias("n_rows"),
            F.lit(len(cols)).alias("n_features"),
            F.expr(f"coalesce(sum(incomplete_{split_name}), 0)").alias("n_incomplete"),
            F.expr(f"int(count_if({split_name} > 0))").alias("n_classes"),
            F.expr(f"int(count_if({split_name} > 0 AND {other_split} = 0))").alias(
                "n_own_classes"
            ),
        )

    return per_class.select(
        F.inline(
            F.array(build_summary(TRAIN, VALIDATION), build_summary(VALIDATION, TRAIN))
        )
    )
