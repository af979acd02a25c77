"""Stream VByte (Lemire, Kurz and Rupp, 2018): byte-oriented integer compression.

Each value takes one to four little-endian data bytes. Lengths are stored separately, four per
control byte with the first value in the lowest bits, so decoding uses branchless table lookups.
"""

import numpy as np

from dayloom.llm.arrays import lengths_to_offsets, row_sums, spans

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the byte lengths, start offsets and bit masks of its four values.
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype("<u4")

_RaggedArray = tuple[np.ndarray, np.ndarray]


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[_RaggedArray, _RaggedArray]:
    """Encode rows of values as control bytes and data bytes, each with their own row offsets.

    Each row is zero-padded to a multiple of four values, so rows can be moved independently.
    """
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -counts % 4), 0
    )
    length_codes = sum(
        (padded >= 256**size).view(np.uint8) for size in (1, 2, 3)
    ).reshape(-1, 4)
    control = sum(
        length_codes[:, index] << shift for index, shift in enumerate(_SHIFTS)
    )
    data = padded.view(np.uint8).compress(
        _MASKS.take(control, axis=0).view(np.uint8).ravel() > 0
    )
    control_offsets = lengths_to_offsets(-(-counts // 4))
    data_offsets = lengths_to_offsets(
        row_sums(_GROUP_BYTES.take(control), control_offsets)
    )
    return (control, control_offsets), (data, data_offsets)


def decode(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array; `counts` gives the number of values per row."""
    codes = np.frombuffer(control, np.uint8)
    starts = _STARTS.take(codes, axis=0)
    starts += lengths_to_offsets(_GROUP_BYTES.take(codes))[:-1, None]
    unaligned_words = np.ndarray(len(data), "<u4", data + bytes(3), strides=1)
    padded = (unaligned_words.take(starts) & _MASKS.take(codes, axis=0)).ravel()
    padding = -counts % 4
    return np.delete(
        padded, spans(lengths_to_offsets(counts + padding)[:-1] + counts, padding)
    )
