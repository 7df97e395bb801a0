"""Test tokenization, packing and training shards with exact round trips against the tokenizer's token IDs."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.corpus import training_vocabulary
from faultline.llm.packing import pack_documents
from faultline.llm.stages import arrow_uri
from faultline.llm.tokens import Encoder, ids_crc32, load_vocabulary
from faultline.llm.training_order import (
    FeistelPermutation,
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

ROWS = [
    *[(doc_id, generate_text(doc_id, doc_id * 3)) for doc_id in range(40)],
    *make_edge_case_documents(),
]
VOCABULARY = training_vocabulary()
ENCODER = Encoder(VOCABULARY.definition, VOCABULARY.dtype, cache_bytes=3000)
EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\xa0́̌'eJÉßǅΣİ×1.,😀",
    "'s",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    utf8_texts = [text.encode() for text in texts]
    assert ENCODER.word_by_word(utf8_texts) == [
        ENCODER.whole(text) for text in utf8_texts
    ]


def test_case_and_diacritic_folding_preserves_token_ids():
    texts = [
        f"A{char}. {char}Z, {char} J{char},'s a.{char}".encode()
        for char in map(chr, range(0x3100))
    ]
    assert ENCODER.word_by_word(texts) == [ENCODER.whole(text) for text in texts]


@pytest.mark.parametrize("wide", [False, True])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, cramped_spark, wide
):
    vocabulary = (
        load_vocabulary("byte_bpe_50k.json", end_id=70_000) if wide else VOCABULARY
    )
    packed = pack_documents(
        create_documents_df(cramped_spark if wide else spark, ROWS, partitions=5),
        vocabulary,
        64,
    )
    checksummed_df = packed.pieces.withColumn(
        "crc", ids_crc32(F.col("ids"), vocabulary)
    )
    token_offset, rebuilt_docs = 0, []
    for piece in checksummed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, vocabulary.dtype)
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(token_offset, 64)
        assert 0 < piece.length == len(ids) <= 64 - piece.offset
        assert (piece.start, piece.crc) == (
            len(rebuilt_docs[-1][2]),
            zlib.crc32(ids.astype("<u4").tobytes()),
        )
        rebuilt_docs[-1][2].extend(ids.tolist())
        token_offset += piece.length

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in ROWS:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        )
        expected[doc_id, len(ids), ids] += 1
    assert (
        Counter(
            (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in rebuilt_docs
        )
        == expected
    )
    assert packed.n_tokens == token_offset
    assert wide or "Exchange hashpartitioning" not in get_physical_plan(packed.pieces)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_feistel_network_is_a_permutation(size):
    assert sorted(FeistelPermutation(size, "key")(np.arange(size))) == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(20_000)
    order_a, order_b = (
        FeistelPermutation(len(indices), key)(indices) for key in ("a", "b")
    )
    for x, y in ((order_a, indices), (order_a, order_b), (order_a[1:], order_a[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    assert FeistelPermutation(10**17, "a")(indices).max() > 10**16


def test_shards_store_sequences_in_slot_order_and_resume_from_any_slot(spark, tmp_path):
    packed = pack_documents(create_documents_df(spark, ROWS), VOCABULARY, 500)
    uri = str(tmp_path / "the shards")
    index_rows = (
        write_training_shards(packed, uri, "key", pad_id=7, shard_sequences=100)
        .orderBy("slot")
        .collect()
    )
    pieces = packed.pieces.orderBy("sequence_id", "offset").collect()
    token_stream = np.frombuffer(
        b"".join(piece.ids for piece in pieces), VOCABULARY.dtype
    )
    sequences = np.pad(
        token_stream, (0, -len(token_stream) % 500), constant_values=7
    ).reshape(-1, 500)
    order = np.argsort(
        FeistelPermutation(len(sequences), "key")(np.arange(len(sequences)))
    )

    for first_slot in (0, 99, 100, 257, len(order), len(order) + 5):
        assert [row.tolist() for row in read_sequences(uri, first_slot)] == sequences[
            order
        ][first_slot:].tolist()
    for slot, (entry, sequence_id) in enumerate(zip(index_rows, order, strict=True)):
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence_id
        ]
        location = (
            slot,
            sequence_id,
            slot // 100,
            slot % 100 * read_layout(uri).stride,
        )
        assert entry[:6] == (
            *location,
            sum(piece.length for piece in sequence_pieces),
            zlib.crc32(sequences[sequence_id]),
        )
        assert list(zip(entry.doc_ids, entry.doc_offsets)) == [
            (piece.doc_id, piece.offset) for piece in sequence_pieces
        ]

    write_training_shards(
        packed, str(tmp_path / "again"), "key", pad_id=7, shard_sequences=100, waves=1
    )
    for shard in (tmp_path / "the shards").glob("*.bin"):
        assert shard.read_bytes() == (tmp_path / "again" / shard.name).read_bytes()
    with pytest.raises(FileExistsError):
        write_training_shards(packed, uri, "another key")


def test_arrow_uri_converts_hadoop_s3a_scheme():
    assert (
        arrow_uri("s3a://bucket/shards")
        == arrow_uri("s3://bucket/shards")
        == "s3://bucket/shards"
    )
    assert arrow_uri("hdfs://cluster/s3a://shards") == "hdfs://cluster/s3a://shards"


def test_empty_input_produces_no_sequences_or_shards(spark, tmp_path):
    packed = pack_documents(create_documents_df(spark, []), VOCABULARY)
    assert packed.n_sequences == 0 and packed.pieces.isEmpty()
    assert write_training_shards(packed, str(tmp_path), "key").isEmpty()
    assert not list(read_sequences(str(tmp_path)))
