"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from faultline.functions.quoting import quote_identifier, quote_identifiers
from faultline.limits import BROADCAST_BYTES, TASK_ROWS, Limit
from faultline.operators.partitioning import get_cpu_bound_partition_count
from faultline.sources.storage import materialize

NUM_SALTS = 64


def fits_broadcast(df: DataFrame, limit: Limit = BROADCAST_BYTES) -> bool:
    """Check whether a stored table of scalars, strings and numeric arrays is estimated to fit in ``limit`` bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"8L * coalesce(array_size({quote_identifier(field.name)}), 0)"
            )
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= limit.of(df.sparkSession)


def compute_salt(*cols: Column | str) -> Column:
    """Compute a deterministic salt from row values, so a retried task partitions its rows the same way."""
    return F.pmod(F.xxhash64(*cols), F.lit(NUM_SALTS)).cast("int")


def salt_bitmask(salt: Column) -> Column:
    """Aggregate the salts of a group's rows into a bitmask with one bit per salt."""
    return F.bit_or(F.call_function("shiftleft", F.expr("1L"), salt)).alias("_salts")


def explode_salts() -> Column:
    """Explode a group's `salt_bitmask` into one row per salt."""
    return F.expr(
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(_salts, bit) = 1))"
    )


def _alias_join_keys(
    right: DataFrame, keys: Sequence[str], match_null_keys: bool
) -> tuple[DataFrame, list[str], str]:
    """Return the right side with its join keys aliased, the aliases, and the SQL join condition."""
    aliases = [f"_key_{index}" for index in range(len(keys))]
    equality_op = "<=>" if match_null_keys else "="
    key_condition = " AND ".join(
        f"{quote_identifier(key)} {equality_op} {alias}"
        for key, alias in zip(keys, aliases)
    )
    return right.withColumnsRenamed(dict(zip(keys, aliases))), aliases, key_condition


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt: Column,
    match_null_keys: bool = False,
) -> DataFrame:
    """Left-join ``df`` to ``groups``, which must have one row per key and include a `salt_bitmask` column.

    Each group is replicated once per salt present in its rows: once or twice for a typical key, up to `NUM_SALTS`
    times for a hot key. Both sides use plain shuffles, so adaptive execution can split any remaining skew.
    """
    replicated = groups.withColumn("_copy_salt", explode_salts()).drop("_salts")
    replicated, aliases, key_condition = _alias_join_keys(
        replicated, keys, match_null_keys
    )
    left = df.withColumn("_salt", salt).withColumn(
        "_slot", F.xxhash64("_salt", *quote_identifiers(keys))
    )
    right = replicated.withColumn("_copy_slot", F.xxhash64("_copy_salt", *aliases))
    # The hash is the only join key, so both sides are radix-sorted. IS TRUE keeps the rest as a residual predicate.
    condition = F.expr(
        f"_slot = _copy_slot AND (_salt = _copy_salt AND {key_condition}) IS TRUE"
    )
    return left.join(right, condition, "left").drop(
        "_salt", "_slot", "_copy_salt", "_copy_slot", *aliases
    )


def attach_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str] | None = None,
    match_null_keys: bool = False,
) -> DataFrame:
    """Left-join one row of statistics per key. By default, rows with a null key are kept but left unmatched.

    The statistics are materialized once. If they fit the broadcast limit, they are broadcast to avoid a shuffle;
    otherwise the join is salted on ``salt_by``, which defaults to all columns.
    """
    stats = materialize(stats)
    if fits_broadcast(stats):
        right, aliases, key_condition = _alias_join_keys(stats, keys, match_null_keys)
        return df.join(F.broadcast(right), F.expr(key_condition), "left").drop(*aliases)
    salt = compute_salt(*quote_identifiers(salt_by or df.columns))
    salt_masks = df.groupBy(quote_identifiers(keys)).agg(salt_bitmask(salt))
    right, aliases, key_condition = _alias_join_keys(salt_masks, keys, match_null_keys)
    return salted_join(
        df,
        stats.join(right, F.expr(key_condition)).drop(*aliases),
        keys,
        salt,
        match_null_keys,
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in ``keys_df``, using a null-safe left semi join.

    ``df`` is scanned once. If there are too many keys to broadcast, both sides use plain shuffles, so adaptive
    execution can split the rows of a hot key.
    """
    distinct_keys = materialize(keys_df.select(quote_identifiers(keys)).distinct())
    right, aliases, key_condition = _alias_join_keys(
        distinct_keys, keys, match_null_keys=True
    )
    # As in `salted_join`, the hash is the only join key, and key equality is checked as a residual predicate.
    hash_condition = F.xxhash64(*quote_identifiers(keys)) == F.xxhash64(*aliases)
    condition = hash_condition & F.expr(f"({key_condition}) IS TRUE")
    return df.join(
        F.broadcast(right) if fits_broadcast(distinct_keys) else right,
        condition,
        "left_semi",
    )


def cogroup_in_blocks(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probe_size_col: str | None = None,
) -> DataFrame:
    """Cogroup probes and targets by key and apply ``func`` to blocks of up to roughly `TASK_ROWS` rows per side.

    Larger groups are split into blocks by hashing each side's ``id`` column, and every probe block is paired with
    every target block of the same key. Each side is scanned twice, so it should be cheap to compute or materialized.
    If each probe is a batch of rows, ``probe_size_col`` names the column that holds the batch size.
    """
    rows_per_block = TASK_ROWS.of(probes.sparkSession)

    def count_blocks(
        df: DataFrame, name: str, size_col: str | None = None
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(
                (F.sum(size_col) if size_col else F.count("*")) / rows_per_block
            ).alias(name)
        )

    counts = count_blocks(probes, "_probe_block", probe_size_col).join(
        count_blocks(targets, "_target_block"), list(keys)
    )
    counts = materialize(counts)
    block_keys = [*keys, "_probe_block", "_target_block"]

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return (
            attach_group_stats(df, counts, keys, salt_by=["id"])
            .withColumn(block_col, F.pmod(F.xxhash64("id"), block_col))
            .withColumn(
                other_block_col, F.expr(f"explode(sequence(0L, {other_block_col} - 1))")
            )
            .repartition(get_cpu_bound_partition_count(df.sparkSession), *block_keys)
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def apply_if_nonempty(probe_rows: pa.Table, target_rows: pa.Table) -> pa.Table:
        return (
            func(probe_rows, target_rows)
            if len(probe_rows) and len(target_rows)
            else empty_result
        )

    probe_blocks = assign_blocks(probes, "_probe_block", "_target_block").groupBy(
        *block_keys
    )
    target_blocks = assign_blocks(targets, "_target_block", "_probe_block").groupBy(
        *block_keys
    )
    return probe_blocks.cogroup(target_blocks).applyInArrow(apply_if_nonempty, schema)
