"""Hashed word shingle sets, and a global ordering that sorts rare shingles first.

Most shingles occur in only one set and cannot produce a candidate pair. `shared_shingles` filters them out by
shuffling packed arrays, so only the remaining shingles are ever expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    lists_by_row,
    run_start_mask,
    struct_array,
)
from faultline.llm.texts import map_text_slices, text_slices
from faultline.operators.partitioning import get_cpu_bound_partition_count

# Approximate number of shingle occurrences that a counting task holds in memory.
BUCKET_SHINGLES = 1_500_000
# Shingles with at least this many occurrences are common. Up to `MAX_COMMON_SHINGLES` of them are broadcast rather
# than counted in a bucket; any beyond that limit are counted normally.
COMMON_SHINGLE_THRESHOLD = 1000
MAX_COMMON_SHINGLES = 500_000
# Above this bucket count, a text slice would have only a few shingles per bucket, so a two-stage shuffle is used.
MAX_DIRECT_BUCKETS = 1 << 15

_SLICE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A token packs a shingle's frequency, bucket and 32 hash bits into one integer, so that rare shingles sort first.
_FREQUENCY_SHIFT = 53
_BUCKET_SHIFT = 32
_TOP_FREQUENCY = 1023
_BUCKETED_SCHEMA = "bucket bigint, codes binary, set_keys binary"
_ROUTED_SCHEMA = "route bigint, buckets binary, codes binary, set_keys binary"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``width`` consecutive words.

    A shorter text forms a single shingle from all its words. Words are split on ASCII whitespace, with A-Z lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _MULTIPLIER + hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return shingles[run_start_mask(shingles)]


def shingle_sets(text: Column, width: int) -> Column:
    """Return each text's `shingle_set` as an array column."""

    def compute_sets(texts: list[bytes]) -> pa.Array:
        sets = [shingle_set(text, width) for text in texts]
        offsets = sizes_to_offsets([len(shingles) for shingles in sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))

    return map_text_slices(compute_sets, "array<bigint>", text)


def set_summary(text: Column, width: int) -> Column:
    """Return a struct column that summarizes each text's shingle set without storing the set itself.

    ``size`` is the shingle count, and ``set_key`` and ``set_check`` form the set's 128-bit digest. ``slack`` is an
    upper bound on the number of token collisions within the set. On the first row of each slice, ``repeated`` lists
    the shingles that occur in more than two texts of the slice; these are used to detect common shingles.
    """

    def compute_summaries(texts: list[bytes]) -> pa.Array:
        sets = [shingle_set(text, width) for text in texts]
        digests = np.array([_digest(shingles) for shingles in sets])
        unique_shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        repeated = struct_array(
            shingle=unique_shingles[counts > 2].view(np.int64), uses=counts[counts > 2]
        )
        return struct_array(
            size=np.array([len(shingles) for shingles in sets]),
            slack=np.array(
                [np.count_nonzero(np.diff(shingles >> 32) == 0) for shingles in sets]
            ),
            set_key=digests[:, 0],
            set_check=digests[:, 1],
            repeated=lists_by_row(
                np.zeros(len(repeated), dtype=np.int64), repeated, len(texts)
            ),
        )

    schema = "size long, slack long, set_key long, set_check long, repeated array<struct<shingle: long, uses: long>>"
    return map_text_slices(compute_summaries, schema, text, _SLICE_BYTES)


def shared_shingles(
    texts: DataFrame,
    summaries: DataFrame,
    width: int,
    bucket_size: int,
    common_threshold: int,
    max_direct_buckets: int,
) -> DataFrame:
    """Return, for each ``set_key``, the sorted ``tokens`` of all shingles that may also occur in another set.

    ``texts`` has a single column, and ``summaries`` holds the fields of its `set_summary`. Equal shingles always map
    to the same token. Collisions between different shingles are rare and can only add candidates.
    """
    spark = texts.sparkSession
    n_buckets = (summaries.agg(F.sum("size")).first()[0] or 0) // bucket_size + 1
    n_buckets = max(n_buckets, 4 * spark.sparkContext.defaultParallelism)
    most_common_df = (
        summaries.selectExpr("inline(repeated)")
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= common_threshold)
        .orderBy(F.desc("uses"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    common = spark.sparkContext.broadcast(
        most_common_df.toArrow()["shingle"].to_numpy()[::-1].astype(np.uint64)
    )
    n_routes = math.isqrt(n_buckets) if n_buckets > max_direct_buckets else 0

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_slice = partial(
            _partition_shingles,
            width,
            n_buckets,
            n_routes,
            np.sort(common.value),
            np.argsort(common.value),
        )
        return map(
            partition_slice,
            text_slices((batch.column(0) for batch in batches), _SLICE_BYTES),
        )

    bucketed_df = (
        _regroup_by_bucket(
            texts.mapInArrow(partition_batches, _ROUTED_SCHEMA), n_routes
        )
        if n_routes
        else texts.mapInArrow(partition_batches, _BUCKETED_SCHEMA)
    )
    # Assign buckets round-robin: with only a few buckets per task, hash partitioning would cause skew.
    n_tasks = min(get_cpu_bound_partition_count(spark), n_buckets)
    return (
        bucketed_df.withColumn("task", F.pmod("bucket", F.lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(_count_bucket, "set_key bigint, tokens array<bigint>")
        .groupBy("set_key")
        .agg(F.sort_array(F.flatten(F.collect_set("tokens"))).alias("tokens"))
    )


def _digest(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), dtype=np.int64)


def _partition_shingles(
    width: int,
    n_buckets: int,
    n_routes: int,
    common: np.ndarray,
    ranks: np.ndarray,
    texts: list[bytes],
) -> pa.RecordBatch:
    """Pack the shingles of a slice's distinct sets into one row per bucket, or per route if ``n_routes`` is nonzero.

    Common shingles would skew their buckets and do not need counting. They are encoded by rank and assigned to a
    negative bucket derived from the slice's set keys.
    """
    sets = {
        _digest(shingles)[0]: shingles
        for shingles in (shingle_set(text, width) for text in texts)
    }
    unique_keys = np.fromiter(sets, dtype=np.int64)
    set_keys = np.repeat(unique_keys, [len(shingles) for shingles in sets.values()])
    shingles = np.concatenate(list(sets.values()))
    codes = (shingles >> 32).astype(np.uint32)
    buckets = (shingles.astype(np.uint32) % n_buckets).astype(
        np.min_scalar_type(-n_buckets - 1)
    )
    if len(common):
        indices = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        is_common = common[indices] == shingles
        codes[is_common] = ranks[indices[is_common]]
        buckets[is_common] = -1 - int(np.bitwise_xor.reduce(unique_keys)) % n_buckets
    if n_routes:
        return _pack_by_key(
            "route",
            buckets % n_routes,
            buckets=buckets.astype(np.int32),
            codes=codes,
            set_keys=set_keys,
        )
    return _pack_by_key("bucket", buckets, codes=codes, set_keys=set_keys)


def _regroup_by_bucket(routed_df: DataFrame, n_routes: int) -> DataFrame:
    """Repartition rows from many slices by route, then repack them by bucket. Each route covers only a few buckets."""

    def repack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _unpack_array(batch["codes"], np.uint32)
            set_keys = _unpack_array(batch["set_keys"], np.int64)
            yield _pack_by_key(
                "bucket",
                _unpack_array(batch["buckets"], np.int32),
                codes=codes,
                set_keys=set_keys,
            )

    tasks_per_route = -(
        -get_cpu_bound_partition_count(routed_df.sparkSession) // n_routes
    )
    partition_id = F.expr(
        f"int(route * {tasks_per_route} + pmod(xxhash64(set_keys), {tasks_per_route}))"
    )
    return routed_df.repartitionById(
        n_routes * tasks_per_route, partition_id
    ).mapInArrow(repack, _BUCKETED_SCHEMA)


def _pack_by_key(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, with each column's values for that key packed as bytes."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    sizes = np.diff(starts, append=len(order))
    packed = {
        name: binary_array(values[order], sizes).cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({key_name: keys[order[starts]].astype(np.int64), **packed})


def _unpack_array(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=dtype)


def _count_bucket(rows: pa.Table) -> pa.Table:
    """Count the distinct sets per shingle in a bucket, and return the shared shingles' tokens grouped by set key."""
    bucket = rows["bucket"][0].as_py()
    codes = _unpack_array(rows["codes"], np.uint32)
    set_keys = _unpack_array(rows["set_keys"], np.int64)
    if bucket >= 0:
        order = np.argsort(codes)
        order = order[_run_sizes(codes[order]) > 1]
        codes, set_keys = codes[order], set_keys[order]
    order = np.lexsort((set_keys, codes))
    order = order[run_start_mask(codes[order], set_keys[order])]
    codes = codes[order].astype(np.int64)
    set_keys = set_keys[order]

    if bucket >= 0:
        frequency = np.minimum(_run_sizes(codes), _TOP_FREQUENCY - 1)
        bucket_bits = (bucket << _BUCKET_SHIFT) % (1 << _FREQUENCY_SHIFT)
        tokens = (frequency << _FREQUENCY_SHIFT | bucket_bits | codes)[frequency > 1]
        set_keys = set_keys[frequency > 1]
    else:
        tokens = _TOP_FREQUENCY << _FREQUENCY_SHIFT | codes
    order = np.argsort(set_keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(set_keys[order]))
    token_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), tokens[order]
    )
    return pa.table({"set_key": set_keys[order[starts]], "tokens": token_lists})


def _run_sizes(values: np.ndarray) -> np.ndarray:
    """Return, for each element of a sorted array, the length of its run of equal values."""
    sizes = np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))
    return np.repeat(sizes, sizes)
