"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length chunks.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums over the partition
totals convert these to global offsets, which the second pass uses to split the token stream. Tokens are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.llm.arrays import sizes_to_offsets, struct_array
from faultline.llm.stages import stored
from faultline.llm.texts import text_slices
from faultline.llm.tokens import Vocabulary, text_encoder
from faultline.operators.joins import attach_group_stats
from faultline.sources.storage import materialize

SEQUENCE_LENGTH = 2048


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus packed into fixed-length sequences. Only the last sequence may be shorter.

    Attributes:
        pieces: One row per document segment within a sequence: ``doc_id``, ``start`` (token offset within the
            document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and ``ids``
            (binary, in the vocabulary's ``dtype``).
        n_tokens: The total number of tokens.
        sequence_length: The number of tokens in a full sequence.
        vocabulary: The vocabulary used for tokenization.
    """

    pieces: DataFrame
    n_tokens: int
    sequence_length: int
    vocabulary: Vocabulary

    @property
    def n_sequences(self) -> int:
        """The number of sequences. Sequence ids are consecutive, starting at 0."""
        return -(-self.n_tokens // self.sequence_length)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PackedCorpus:
    """Tokenize documents and pack them into sequences in partition order. Each token belongs to exactly one piece.

    Null or empty text produces only the end-of-document token, and long text spans as many sequences as needed.
    Document ids are passed through, so rows with null or duplicate ids are packed like any other. Other columns are
    ignored. Empty input produces no sequences.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized_df = stored(
        _tokenize_documents(docs, vocabulary, id_col, text_col), "tokens"
    )
    partition_totals_df = tokenized_df.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # An unpartitioned window is safe here because there is only one row per input partition.
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("part"))
    partition_offsets_df = materialize(
        partition_totals_df.select(
            "part", "tokens", (cumulative_tokens - F.col("tokens")).alias("part_start")
        )
    )
    with_offsets_df = attach_group_stats(
        tokenized_df, partition_offsets_df, ["part"], salt_by=["in_part"]
    )
    pieces_df = _split_into_pieces(
        with_offsets_df.withColumn("doc_start", F.expr("part_start + in_part")),
        sequence_length,
        vocabulary.id_bytes,
    )
    return PackedCorpus(
        pieces_df,
        partition_offsets_df.agg(F.sum("tokens")).first()[0] or 0,
        sequence_length,
        vocabulary,
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str
) -> DataFrame:
    """Compute token ids and offsets in the task that stores them, so they stay consistent if a retry reorders rows."""
    encode = text_encoder(docs.sparkSession, vocabulary)
    id_bytes = vocabulary.id_bytes

    @F.arrow_udf("ids binary, doc_tokens bigint, in_part bigint")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_offset = 0
        for texts in text_slices(batches):
            ids = encode(texts)
            offsets = next_offset + sizes_to_offsets(
                [len(encoded) // id_bytes for encoded in ids]
            )
            next_offset = offsets[-1]
            yield struct_array(
                ids=pa.array(ids, pa.binary()),
                doc_tokens=np.diff(offsets),
                in_part=offsets[:-1],
            )

    tokens = tokenize.asNondeterministic()(column(text_col).cast("string"))
    tokenized_df = docs.select(
        column(id_col).alias("doc_id"),
        F.spark_partition_id().alias("part"),
        tokens.alias("tokens"),
    )
    return tokenized_df.select("doc_id", "part", "tokens.*")


def _split_into_pieces(
    docs: DataFrame, sequence_length: int, id_bytes: int
) -> DataFrame:
    sequence_ids_expr = f"explode(sequence(doc_start div {sequence_length}, (doc_start + doc_tokens - 1) div {sequence_length}))"
    return (
        docs.withColumn("sequence_id", F.expr(sequence_ids_expr))
        .withColumn(
            "start", F.expr(f"greatest(sequence_id * {sequence_length} - doc_start, 0)")
        )
        .withColumn(
            "length",
            F.expr(
                f"least((sequence_id + 1) * {sequence_length} - doc_start, doc_tokens) - start"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"doc_start + start - sequence_id * {sequence_length} AS offset",
            f"substring(ids, start * {id_bytes} + 1, length * {id_bytes}) AS ids",
        )
    )
