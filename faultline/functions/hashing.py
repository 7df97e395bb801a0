"""Seeded hashes for pseudorandom row ordering that is reproducible across clusters and engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.quoting import column


def seeded_digest(col_name: str, seed: int) -> Column:
    """Return the MD5 of ``'<seed>:<value>'`` as lowercase hex, or null for a null value."""
    return F.md5(F.concat(F.lit(f"{seed}:"), column(col_name).cast("string")))


def seeded_bucket(col_name: str, seed: int, n_buckets: int) -> Column:
    """Return a hash bucket from 0 to ``n_buckets - 1``, derived from the digest's first eight hex digits."""
    hash_prefix = F.conv(F.substring(seeded_digest(col_name, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return F.pmod(hash_prefix, F.lit(n_buckets)).cast("int")
