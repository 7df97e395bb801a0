"""Column expressions and task-side helpers for batching texts into size-bounded slices and splitting out words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.llm.arrays import binary_array, sizes_to_offsets

SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64
_SPACE = ord(" ")

# A plain word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Byte translation tables for `split_words`. Each maps word delimiters to a space.
PLAIN_WORD_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def text_or_empty(text: Column) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Extract a text's plain words as an array. Null yields an empty array."""
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(text)), F.lit(PLAIN_WORD_PATTERN), 0
    )


def text_slices(
    arrays: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Rebatch texts into UTF-8 lists of about ``slice_bytes``. Texts are never split, and nulls become empty."""
    texts, size = [], 0
    for array in arrays:
        for value in array.cast(pa.large_binary()):
            texts.append(value.as_py() or b"")
            size += len(texts[-1]) + _ROW_BYTES
            if size >= slice_bytes:
                yield texts
                texts, size = [], 0
    if texts:
        yield texts


def map_text_slices(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to each slice of a text column in an Arrow UDF. It must return one value per text."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, text_slices(arrays, slice_bytes))

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text.cast("string"))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a text slice, indexed consecutively across the slice.

    Attributes:
        vocabulary: The distinct words, as bytes.
        codes: The vocabulary index of each word.
        bounds: Word offsets. Text ``i`` contains the words in ``[bounds[i], bounds[i + 1])``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    _data: np.ndarray
    _word_edges: np.ndarray
    _text_starts: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def char_spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` character offsets of each inclusive word range, relative to its own text."""
        continuations = np.flatnonzero((self._data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        base_offsets = to_char_offsets(self._text_starts[self.text_of(first_word)])
        starts = self._word_edges[2 * first_word]
        ends = self._word_edges[2 * last_word + 1]
        return (
            to_char_offsets(starts) - base_offsets,
            to_char_offsets(ends) - base_offsets,
        )


def split_words(
    texts: list[bytes],
    translation: bytes,
    find_extra_splits: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Words:
    """Apply a byte translation table to the texts, split them on spaces and dictionary-encode the words.

    ``find_extra_splits`` receives the translated bytes and returns additional split offsets within words.
    """
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation), dtype=np.uint8
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if find_extra_splits:
        edges = np.sort(
            np.concatenate([edges, np.repeat(find_extra_splits(data), 2)]),
            kind="stable",
        )
    encoded = binary_array(data[in_word], edges[1::2] - edges[::2]).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(edges[::2], text_starts)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, data, edges, text_starts
    )
