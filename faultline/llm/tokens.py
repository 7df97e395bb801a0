"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.functions.matrices import splitmix64_mix
from faultline.llm.arrays import binary_array, sizes_to_offsets, expand_ranges
from faultline.llm.texts import WHITESPACE_TRANSLATION, split_words

CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 23
_BYTE_WEIGHTS = splitmix64_mix(np.arange(1, 65, dtype=np.uint64))

# Matches a word of precomposed Latin letters. Excludes the dotted capital I, whose lowercase ends in a combining dot.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"
# Matches a possible UTF-8 combining mark after an uppercase letter. The pair may compose differently once lowercased.
_CAPITAL_WITH_MARK = re.compile(rb"[\xcc-\xff](?<=[A-Z].)")
# Byte lookup tables: ASCII punctuation except the apostrophe, lowercase ASCII letters, and the trailing UTF-8 bytes
# of lowercase Latin-1 letters.
_IS_MARK, _IS_SMALL, _ENDS_SMALL = (
    np.isin(np.arange(256), [char.encode()[-1] for char in chars])
    for chars in (
        string.punctuation.replace("'", ""),
        string.ascii_lowercase,
        "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the storage format of its token ids.

    Attributes:
        definition: The contents of the tokenizer's JSON file.
        end_id: The end-of-document token id appended to every document.
        dtype: The little-endian NumPy dtype of a stored id: two bytes if all ids fit, otherwise four.
        wordwise: Whether the tokenizer lowercases, drops whitespace and splits letters from punctuation. If so, each
            distinct word is encoded only once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    dtype: str
    wordwise: bool

    @property
    def id_bytes(self) -> int:
        """The size of one stored token id in bytes."""
        return np.dtype(self.dtype).itemsize


def load_vocabulary(
    filename: str, end_id: int, wordwise: bool = False, folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need a copy of the file.

    Any truncation or padding configured in the file is disabled, so texts are always encoded in full.
    """
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), encoding="utf-8"
    ) as file:
        definition = json.dumps(json.load(file) | {"truncation": None, "padding": None})
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return Vocabulary(
        definition, end_id, "<u2" if max_id < 1 << 16 else "<u4", wordwise
    )


def text_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[list[bytes]], list[bytes]]:
    """Return a task-side function that encodes each text in a slice as packed token ids, followed by ``end_id``."""
    dtype = vocabulary.dtype
    wordwise = vocabulary.wordwise
    end_token = np.array([vocabulary.end_id], dtype=dtype).tobytes()
    # Workers reuse a broadcast value across tasks, so the encoder and its cache are stored in it too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def encode(texts: list[bytes]) -> list[bytes]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], dtype)
        encoded = (
            state["encoder"].word_by_word(texts)
            if wordwise
            else map(state["encoder"].whole, texts)
        )
        return [ids + end_token for ids in encoded]

    return encode


def ids_crc32(ids: Column, vocabulary: Vocabulary) -> Column:
    """Compute the CRC-32 of packed ids as little-endian 32-bit integers, so it is independent of the stored width."""
    dtype = vocabulary.dtype

    @F.arrow_udf("bigint")
    def checksum(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.frombuffer(row.as_py(), dtype).astype("<u4"))
                for row in packed
            ],
            pa.int64(),
        )

    return checksum(ids)


class Encoder:
    """Encodes UTF-8 texts as packed token ids, using a size-bounded per-word cache.

    The cache consists of two arrays (words and ids) and a hash table of indices into them, which allows vectorized
    lookup of a slice's words. A hit requires the cached word to match exactly. The cache is cleared when full.
    """

    def __init__(
        self, definition: str, dtype: str, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._cache_bytes = cache_bytes
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode().lower() for token in added_tokens]
        self._empty_cache()

    def whole(self, text: bytes) -> bytes:
        """Encode a full text with the tokenizer, bypassing the cache."""
        return np.array(
            self._encode(text.decode(errors="replace")), dtype=self._dtype
        ).tobytes()

    def word_by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text by concatenating its words' token ids, tokenizing only uncached words.

        To improve the cache hit rate, each text is first lowercased and split between letters and punctuation,
        unless doing so could change its ids.
        """
        can_normalize = [self._is_plain(text) for text in texts]
        normalized_ids = self._from_words(
            [text.lower() for text, safe in zip(texts, can_normalize) if safe],
            _marks_after_letters,
        )
        verbatim_ids = self._from_words(
            [text for text, safe in zip(texts, can_normalize) if not safe]
        )
        return [
            next(normalized_ids if safe else verbatim_ids) for safe in can_normalize
        ]

    def _is_plain(self, text: bytes) -> bool:
        lowered = text.lower()
        may_compose = not text.isascii() and _CAPITAL_WITH_MARK.search(text)
        return not may_compose and not any(token in lowered for token in self._special)

    def _from_words(
        self, texts: list[bytes], find_extra_splits: Callable | None = None
    ) -> Iterator[bytes]:
        words = split_words(texts, WHITESPACE_TRANSLATION, find_extra_splits)
        _, offsets, data = self._ids_of(words.vocabulary).take(words.codes).buffers()
        for start, end in pairwise(
            np.frombuffer(offsets, dtype=np.int64)[words.bounds].tolist()
        ):
            yield data[start:end].to_pybytes()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._empty_cache()
        slots = _hash_words(words) % _CACHE_SLOTS
        indices = self._place_of[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            self._place_of[slots[misses]] = indices[misses] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
        return self._ids.take(indices)

    def _empty_cache(self) -> None:
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._place_of = np.zeros(_CACHE_SLOTS, dtype=np.int32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. As a fast path, Latin-only words are normalized by lookup and passed directly to the model."""
        line = b" ".join(words.to_numpy(zero_copy_only=False)).decode(errors="replace")
        latin_mask = pc.match_substring_regex(
            words.view(pa.large_string()), _LATIN_WORD
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, normalized, is_latin in zip(
            line.split(" "), line.translate(self._spelling).split(" "), latin_mask
        ):
            ids += (
                [token.id for token in tokenize(normalized)]
                if is_latin
                else self._encode(word)
            )
            offsets.append(len(ids))
        return binary_array(np.array(ids, dtype=self._dtype), np.diff(offsets))

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """A translation table mapping each Latin letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = (
            char for char in map(chr, range(0x250)) if re.match(_LATIN_WORD, char)
        )
        return {ord(" "): " "} | {
            ord(letter): split(normalize(letter))[0][0] for letter in letters
        }


def _marks_after_letters(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(_IS_MARK.take(data))
    return offsets[
        _IS_SMALL[data[offsets - 1]]
        | _ENDS_SMALL[data[offsets - 1]] & (data[offsets - 2] == 0xC3)
    ]


def _hash_words(words: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(words).to_numpy()
    weights = _BYTE_WEIGHTS.take(
        expand_ranges(np.zeros_like(sizes), sizes) & (len(_BYTE_WEIGHTS) - 1)
    )
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8, count=len(weights))
    return splitmix64_mix(np.add.reduceat(weights * data, sizes_to_offsets(sizes)[:-1]))
