"""Write packed sequences as binary shards in training order.

A keyed permutation assigns each sequence a slot, and each range of slots is stored as one file of fixed-length rows.
A trainer reads the files sequentially and can resume at any slot by computing its offset. The output directory has:

- ``shard-NNNNNNNN.bin``: a headerless row-major matrix of little-endian token ids, suitable for memory mapping;
- ``index/``: a Parquet table with the location, checksum and document boundaries of every sequence;
- ``layout.json``: the `ShardLayout`. It is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultline.functions.matrices import splitmix64_mix
from faultline.llm.packing import PackedCorpus
from faultline.llm.stages import open_file, task_file
from faultline.sources.storage import (
    exists,
    make_folder,
    qualify_uri,
    settled,
    write_text,
)

SHARD_SEQUENCES = 8192
WRITE_WAVES = 3
_FEISTEL_ROUNDS = 8

_INDEX_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "slot",
            "sequence_id",
            "shard",
            "byte_offset",
            "n_tokens",
            "row_crc32",
        )
    ]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_offsets")]
)


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)``, computed independently per value without a lookup table or sort.

    A Feistel network permutes a domain rounded up to the next even power of two. Out-of-range results are
    re-encrypted until they fall in range (cycle-walking), which takes at most four iterations on average.
    """

    size: int
    key: str

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        """Return the permuted positions of ``numbers``, which must be in ``range(size)``."""
        positions = numbers.astype(np.uint64)
        if np.any(positions >= self.size):
            raise ValueError(f"Only numbers below {self.size} have a place")
        pending = np.arange(len(positions))
        while len(pending):
            positions[pending] = self._encrypt(positions[pending])
            pending = pending[positions[pending] >= self.size]
        return positions.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_ROUNDS),
            dtype="<u8",
        ):
            left, right = right, left ^ (splitmix64_mix(right + round_key) & mask)
        return (left << half_bits) | right


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    pad_id: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one stored sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)


def shard_location(uri: str, shard: int) -> str:
    """Return the URI of a shard file."""
    return f"{uri}/shard-{shard:08d}.bin"


def write_training_shards(
    corpus: PackedCorpus,
    uri: str,
    key: str,
    pad_id: int = 0,
    shard_sequences: int = SHARD_SEQUENCES,
    waves: int = WRITE_WAVES,
) -> DataFrame:
    """Write the sequences to a directory in the order determined by ``key``, and return the index.

    The index has ``slot``, ``sequence_id``, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding),
    ``row_crc32`` (of the stored row), and ``doc_ids`` with the ``doc_offsets`` at which their pieces start.
    Document ids must be integers; null and duplicate ids are preserved. The single partial sequence is padded
    with ``pad_id``. An empty corpus produces a layout, an empty index and no shards. Raises `FileExistsError` if the
    directory already contains an index.

    The shards are written in up to ``waves`` passes, each of which shuffles only its own shards' tokens. More passes
    use less scratch disk but scan the tokens more often. The output is the same either way.
    """
    spark = corpus.pieces.sparkSession
    if exists(spark, f"{uri}/index"):
        raise FileExistsError(f"{uri} already holds shards")
    layout = ShardLayout(
        corpus.n_sequences,
        corpus.sequence_length,
        shard_sequences,
        corpus.vocabulary.dtype,
        pad_id,
        key,
    )
    make_folder(spark, uri)
    write_partition = partial(_write_shards, qualify_uri(spark, uri), layout)
    pieces_df = _with_slots(corpus.pieces, layout)

    index_df = spark.createDataFrame(_INDEX_SCHEMA.empty_table())
    shards_per_wave = max(1, -(-layout.n_shards // waves))
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        wave_df = (
            pieces_df.where(
                F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            .repartitionById(
                shards_per_wave, (F.col("shard") - first_shard).cast("int")
            )
            .sortWithinPartitions("slot", "offset")
        )
        index_df = index_df.unionByName(
            settled(
                wave_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
            )
        )
    index_df.write.parquet(f"{uri}/index")
    write_text(spark, f"{uri}/layout.json", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(index_df.schema).parquet(f"{uri}/index")


def read_layout(uri: str) -> ShardLayout:
    """Read the layout of a completed shard directory."""
    with open_file(f"{uri}/layout.json") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the padded sequences in training order, starting at ``first_slot``. Does not require Spark."""
    layout = read_layout(uri)
    first_shard, row_offset = divmod(
        min(first_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.n_shards):
        with open_file(shard_location(uri, shard)) as file:
            file.seek(row_offset * layout.stride if shard == first_shard else 0)
            while row := file.read(layout.stride):
                yield np.frombuffer(row, dtype=layout.dtype)


def _with_slots(pieces_df: DataFrame, layout: ShardLayout) -> DataFrame:
    permute = FeistelPermutation(layout.n_sequences, layout.key)

    @F.arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy()))

    slot = compute_slots.asNondeterministic()("sequence_id").alias("slot")
    slotted_df = pieces_df.select(
        slot, "sequence_id", "offset", F.col("doc_id").cast("bigint"), "ids"
    )
    return slotted_df.withColumn("shard", F.expr(f"slot div {layout.shard_sequences}"))


def _write_shards(
    uri: str, layout: ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream pieces into their shard files and yield the index rows. The input must be sorted by slot and offset."""
    padding = np.full(layout.sequence_length, layout.pad_id, dtype=layout.dtype)
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard, shard_pieces in groupby(pieces, itemgetter("shard")):
        index_rows = []
        with task_file(shard_location(uri, shard)) as file:
            for slot, group in groupby(shard_pieces, itemgetter("slot")):
                parts = list(group)
                ids = b"".join(part["ids"] for part in parts)
                n_tokens = len(ids) // padding.itemsize
                row = ids + padding[n_tokens:].tobytes()
                index_rows.append(
                    {
                        "slot": slot,
                        "sequence_id": parts[0]["sequence_id"],
                        "shard": shard,
                        "byte_offset": file.tell(),
                        "n_tokens": n_tokens,
                        "row_crc32": zlib.crc32(row),
                        "doc_ids": [part["doc_id"] for part in parts],
                        "doc_offsets": [part["offset"] for part in parts],
                    }
                )
                file.write(row)
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
