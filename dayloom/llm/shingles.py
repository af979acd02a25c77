"""Build word shingle sets for documents, with prefixes under several global orderings.

Ordering 0 sorts shingles by ascending document frequency. The other orderings are random
permutations. In all of them, shingles unique to one document come first.

Documents are hash-partitioned into packs of a few megabytes. A pack sends each distinct shingle
once to the task that counts it, and receives the totals in the same order. Regardless of its
frequency, a shingle costs each pack five bytes in the request and one in the response.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from dayloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    row_sums,
    runs,
    splitmix64,
    spans,
    to_binary,
)
from dayloom.llm.frames import compute_num_groups, hash_bucket, total
from dayloom.llm.words import hash_words

_PACK_BYTES = 4 * 2**20
_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prefix_columns(num_orderings: int) -> list[str]:
    """Return the prefix column names, one per ordering."""
    return [f"prefix_{ordering}" for ordering in range(num_orderings)]


def build_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, num_orderings: int
) -> DataFrame:
    """Return doc_id, size, set_key, shared and the prefixes for each (doc_id, text) row.

    Prefix filtering: two sets can reach `threshold` only if, under any ordering, they share one of
    their first `size - ceil(threshold * size) + 1` shingles. Shingles unique to a document are
    excluded from `shared` and the prefixes. If they fill the whole prefix, no match is possible
    and only doc_id and size are set. Identical sets have the same set_key.
    """
    num_packs = compute_num_groups(
        texts, total(texts, octet_length("text") + _ROW_BYTES), _PACK_BYTES
    )
    list_fields = dict.fromkeys(
        ["shared", *prefix_columns(num_orderings)], pa.list_(pa.int64())
    )
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "size": pa.int64(),
            "set_key": pa.binary(),
            **list_fields,
        }
    )

    def build_requests(docs: pa.Table) -> pa.Table:
        return _build_count_requests(docs, width, num_packs)

    def build_rows(docs: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _build_shingle_rows(docs, responses, width, threshold, num_orderings),
            schema,
        )

    def group_by_pack():
        return texts.withColumn("pack", hash_bucket(num_packs, "doc_id")).groupBy(
            "pack"
        )

    requests = group_by_pack().applyInArrow(
        build_requests, "asker bigint, part bigint, keys binary, counts binary"
    )
    responses = requests.groupBy("part").applyInArrow(
        _resolve_count_requests, "asker bigint, part bigint, commonness binary"
    )
    cogrouped = group_by_pack().cogroup(responses.groupBy("asker"))
    return cogrouped.applyInArrow(build_rows, from_arrow_schema(schema))


def _sets(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a pack's sorted distinct shingle hashes, indices into them, and document offsets.

    A text with fewer than `width` words produces one shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(docs["text"].combine_chunks(), pc.ascii_lower)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.sign(word_counts))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded[step : step + len(rolling_hashes)]
        )
    hashes = splitmix64(
        rolling_hashes[
            spans(offsets[:-1] + width * np.arange(len(docs)), shingle_counts)
        ]
    )
    unique_hashes, indices = np.unique(hashes, return_inverse=True)
    pairs, _ = runs(
        np.sort(np.repeat(np.arange(len(docs)) << 32, shingle_counts) | indices)
    )
    return (
        unique_hashes,
        pairs & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(docs))),
    )


def _build_count_requests(docs: pa.Table, width: int, parts: int) -> pa.Table:
    """Key shingle counts by partition and 32 hash bits. Collisions overcount, which is safe."""
    unique_hashes, indices, _ = _sets(docs, width)
    partition_ids, offsets = runs((unique_hashes >> 32) * parts >> 32)
    return pa.table(
        {
            "asker": pa.repeat(docs["pack"][0], len(partition_ids)),
            "part": partition_ids.astype(np.int64),
            "keys": to_binary(unique_hashes.astype(np.uint32), offsets),
            "counts": to_binary(
                np.minimum(np.bincount(indices), 255).astype(np.uint8), offsets
            ),
        }
    )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Return each key's log-scaled document frequency, where 0 means a single document."""
    keys, offsets = from_binary(questions["keys"], np.uint32)
    _, indices = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(indices, from_binary(questions["counts"], np.uint8)[0])
    log_freqs = to_binary((4 * np.log2(doc_freqs)).astype(np.uint8)[indices], offsets)
    return questions.select(["asker", "part"]).append_column("commonness", log_freqs)


def _build_shingle_rows(
    docs: pa.Table,
    responses: pa.Table,
    width: int,
    threshold: Fraction,
    num_orderings: int,
) -> list[dict]:
    unique_hashes, indices, offsets = _sets(docs, width)
    log_freqs = from_binary(responses.sort_by("part")["commonness"], np.uint8)[0][
        indices
    ]
    sizes = np.diff(offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = row_sums(log_freqs > 0, offsets) - np.maximum(min_overlaps, 1) + 1
    rows = pa.table({"doc_id": docs["doc_id"], "size": sizes}).to_pylist()
    for doc_index in np.flatnonzero(prefix_sizes > 0):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        hashes = unique_hashes[indices[doc_slice]]
        freq_order = np.argsort(log_freqs[doc_slice], kind="stable")
        shared_hashes = hashes[freq_order[log_freqs[doc_slice][freq_order] > 0]]
        rows[doc_index].update(
            set_key=xxhash.xxh3_128_digest(hashes), shared=shared_hashes.view(np.int64)
        )
        for ordering, column in enumerate(prefix_columns(num_orderings)):
            ordered_hashes = (
                np.sort(splitmix64(shared_hashes, ordering))
                if ordering
                else shared_hashes
            )
            rows[doc_index][column] = ordered_hashes[: prefix_sizes[doc_index]].view(
                np.int64
            )
    return rows
