"""Small NumPy and Arrow steps that several operators run inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column. The first row does."""
    first = np.ones(len(columns[0]), dtype=bool)
    first[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return first


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of values, one binary value per run."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lists_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """One list per row, from values that are ordered by the row they belong to."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=n_rows)).astype(np.int32), values
    )
