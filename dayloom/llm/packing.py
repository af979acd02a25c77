"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenises its input rows and packs the pieces into a bounded number of open sequences.
No shuffle is needed, and memory use is independent of the input size.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring

from dayloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    to_binary,
)
from dayloom.llm.frames import select_id_and_text
from dayloom.llm.tokenizing import SLICE_BYTES, Encoder, broadcast_vocabulary

_ID_BYTES = 4
_SEQUENCE_SCHEMA = """
    n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, piece int, start bigint, length bigint, offset bigint>>
"""


class Piece(NamedTuple):
    """A contiguous range of one document's token ids, packed as a unit."""

    doc_id: int
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Up to `limit` partially filled bins. Bit f of the bitset is set if a bin has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free: dict[int, list[list[Piece]]] = defaultdict(list)
        self._bitset = self._count = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best-fitting bin and return the bin closed as a result, if any.

        A bin closes when it is full. If a new bin would exceed the limit, the fullest is evicted.
        """
        free_space = self._least_free(piece.length)
        pieces = self._take(free_space) if free_space else []
        pieces.append(piece)
        remaining = (free_space or self._capacity) - piece.length
        if not remaining:
            return pieces
        evicted_bin = (
            self._take(self._least_free(1)) if self._count == self._limit else None
        )
        self._by_free[remaining].append(pieces)
        self._bitset |= 1 << remaining
        self._count += 1
        return evicted_bin

    def close_all(self) -> list[list[Piece]]:
        """Close and return the remaining bins, fullest first."""
        return [self._take(self._least_free(1)) for _ in range(self._count)]

    def _least_free(self, required: int) -> int:
        fit_mask = self._bitset >> required
        return fit_mask and required + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_space: int) -> list[Piece]:
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return self._by_free[free_space].pop()


def pack_sequences(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 1024,
    max_open_bins: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return sequence_id, n_tokens, ids and pieces for sequences of at most `capacity` tokens.

    Each document is tokenised with the `vocabulary` file and terminated with `end_id`. Only
    documents longer than `capacity` are split, with every piece but the first at full length.
    `ids` holds little-endian unsigned 32-bit integers; `pieces` lists each piece's doc_id, piece
    number, start in the document, length, and offset in the sequence.

    A null or empty text produces only `end_id`. Duplicate rows and ids are not deduplicated, and
    rows with a null id are dropped. Pieces of equal length are packed in row order. Empty input
    produces no sequences.
    """
    if capacity < 1 or max_open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    pack = partial(
        _pack_batches,
        vocabulary=vocab_broadcast,
        end_id=end_id,
        capacity=capacity,
        limit=max_open_bins,
    )
    sequences = select_id_and_text(docs, id_column, text_column).mapInArrow(
        pack, _SEQUENCE_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, with its token ids."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    token_ids = substring(
        "ids", col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    return pieces.withColumn("ids", token_ids)


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    capacity: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    encoder, bins = None, OpenBins(capacity, limit)
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        encoder = encoder or Encoder(vocabulary.value)
        pieces = _split_into_pieces(
            batch["doc_id"].to_numpy(), *encoder.encode(batch["text"], end_id), capacity
        )
        # Pack each batch longest first, so that short pieces can fill the remaining gaps.
        pieces.sort(key=lambda piece: -piece.length)
        if closed_bins := list(filter(None, map(bins.place, pieces))):
            yield _build_sequence_batch(closed_bins)
    if closed_bins := bins.close_all():
        yield _build_sequence_batch(closed_bins)


def _split_into_pieces(
    doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> list[Piece]:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices))
    pieces_after = piece_offsets[doc_indices + 1] - 1 - piece_indices
    splits = np.append(0, offsets[doc_indices + 1] - pieces_after * capacity)
    fields = (
        doc_ids[doc_indices],
        piece_indices - piece_offsets[doc_indices],
        splits[:-1] - offsets[doc_indices],
        np.diff(splits),
    )
    return list(
        map(
            Piece,
            *(field.tolist() for field in fields),
            to_binary(token_ids, splits).to_pylist(),
        )
    )


def _build_sequence_batch(bins: list[list[Piece]]) -> pa.RecordBatch:
    doc_ids, piece_numbers, starts, lengths, token_ids = zip(
        *(piece for sequence in bins for piece in sequence)
    )
    piece_offsets = lengths_to_offsets([len(sequence) for sequence in bins])
    token_offsets = lengths_to_offsets(lengths)
    sequence_offsets = token_offsets[piece_offsets]
    relative_offsets = (
        token_offsets[:-1] - sequence_offsets[offsets_to_row_indices(piece_offsets)]
    )
    pieces = pa.StructArray.from_arrays(
        [
            doc_ids,
            pa.array(piece_numbers, pa.int32()),
            starts,
            lengths,
            relative_offsets,
        ],
        ["doc_id", "piece", "start", "length", "offset"],
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary(
                np.frombuffer(b"".join(token_ids), "<u4"), sequence_offsets
            ),
            "pieces": pa.ListArray.from_arrays(piece_offsets, pieces),
        }
    )
