"""Helpers for converting feature vectors between Spark columns, Arrow arrays and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier


def double_array(col_names: Sequence[str]) -> Column:
    """The columns as one ``array<double>``, in the given order."""
    return F.expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in col_names)})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)


def to_lists(values: pa.Array | np.ndarray, n_rows: int) -> pa.Array:
    """Split a flat array into ``n_rows`` lists of equal length."""
    list_size = len(values) // max(n_rows, 1)
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * list_size, values
    )


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialise records into binary blobs split at ``starts``. Spark transfers these far faster than separate rows."""
    offsets = pa.array(
        np.append(starts, len(records)) * records.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(records.tobytes())]
    )


def unpack_records(blobs: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """Deserialise binary blobs into a single array of records."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


def restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align the results for non-null inputs with the full input array, inserting null wherever the input is null."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(sorted_keys), dtype=bool)
    is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(is_start)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
