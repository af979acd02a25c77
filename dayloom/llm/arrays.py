"""NumPy and Arrow helpers for the work inside tasks.

Rows of varying length are held as flat `values` and `bounds`: row i is
`values[bounds[i]:bounds[i + 1]]`. Between tasks such a row travels as one binary value.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the bounds of rows that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return for every value the row that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of every row; that of an empty row is 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions that the given spans cover, one span after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and the bounds of every run of equal keys."""
    opens = np.ones(len(keys), bool)
    opens[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(opens)
    return keys[starts], np.append(starts, len(keys))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map 64-bit integers one to one onto others that look random (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Turn each row into one binary value."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * width)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    large = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )
    return large.cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column; a null is an empty row."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `size` bytes of a column, plus one row."""
    for batch in batches:
        before = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        _, cuts = runs(before // size)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)
