"""Store token ids in compact binary files, ranked by frequency and encoded with Stream VByte.

An output folder contains:

- `token_counts/`: Parquet rows of id and count. Each id is stored as its rank, ordered by count
  descending and then id ascending, so the 256 most frequent ids take one data byte.
- `tokens-NNNNNN.svb`: blocks of documents in ascending id order. A block holds the magic bytes
  `SVB1`, three little-endian 32-bit counts (documents, control bytes, data bytes), the 64-bit
  document ids, the 64-bit token count of each document, the control bytes and the data bytes.
- `manifest/`: Parquet rows of shard, file and n_tokens. It is written last.
"""

import itertools
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from dayloom.llm import stream_vbyte
from dayloom.llm.arrays import lengths_to_offsets, from_binary, slice_batches, to_binary
from dayloom.llm.frames import (
    compute_num_groups,
    select_id_and_text,
    exclusive_prefix_sum,
    total,
)
from dayloom.llm.tokenizing import SLICE_BYTES, Encoder, broadcast_vocabulary
from dayloom.sinks.files import write_file_atomically
from dayloom.sources.storage import open_folder, qualify_path
from dayloom.workspace import materialize

_MAGIC = b"SVB1"
_BLOCK_HEADER = "<4sIII"
_BLOCK_BYTES = 2**19
_MANIFEST_SCHEMA = "shard int, file string, n_tokens bigint"

_Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int = 2**28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise each document with the `vocabulary` file, append `end_id` and write to a new folder.

    Texts are tokenised once and only the encoded bytes are shuffled. A null or empty text produces
    only `end_id`. Rows with duplicate ids are all written, ordered by their encoded bytes; rows
    with a null id are dropped. Empty input produces a folder with no shards. The write fails if
    the folder already contains token files.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    vocab_broadcast = broadcast_vocabulary(spark, vocabulary)
    dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_file(vocabulary).get_vocab().values())
    )
    tokenise = partial(
        _tokenise, vocabulary=vocab_broadcast, end_id=end_id, dtype=dtype
    )
    texts = select_id_and_text(docs, id_column, text_column)
    tokens = materialize(
        texts.mapInArrow(tokenise, "doc_id bigint, ids binary"), "zstd"
    )

    partial_counts = tokens.select("ids").mapInArrow(
        partial(_count, dtype=dtype), "id bigint, n bigint"
    )
    partial_counts.groupBy("id").agg(F.sum("n").alias("count")).write.parquet(
        f"{folder}/token_counts"
    )

    num_tokens = total(spark.read.parquet(f"{folder}/token_counts"), col("count"))
    num_shards = compute_num_groups(tokens, num_tokens, shard_tokens)
    probabilities = [shard / num_shards for shard in range(1, num_shards + 1)]
    last_ids = np.array(
        tokens.approxQuantile("doc_id", probabilities, 0.1 / num_shards)[:-1]
    )
    encode = partial(
        _encode_batches,
        dtype=dtype,
        ranking=_read_token_ranking(spark, folder),
        last_ids=last_ids,
    )
    (
        tokens.mapInArrow(
            encode, "shard int, doc_id bigint, n bigint, control binary, data binary"
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("doc_id", "n", "control", "data")
        .mapInArrow(partial(_write_shard, folder=folder), _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as rows of doc_id, start (global token offset), n_tokens and ids.

    `ids` holds the original token ids as little-endian unsigned 32-bit integers. The read fails
    if a shard is truncated or has an invalid format.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.withColumn(
        "start", exclusive_prefix_sum("n_tokens", [], ["shard"])
    )
    read_shards = partial(
        _read_shards, folder=folder, ranking=_read_token_ranking(spark, folder)
    )
    return shards.repartitionById(max(1, manifest.count()), "shard").mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_token_ranking(spark: SparkSession, folder: str) -> np.ndarray:
    """Collect token ids in rank order; the result is bounded by the vocabulary size."""
    counts = spark.read.parquet(f"{folder}/token_counts").toArrow()
    ranked = counts.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _tokenise(
    batches: _Batches, vocabulary: Broadcast, end_id: int, dtype: np.dtype
) -> _Batches:
    encoder = None
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        encoder = encoder or Encoder(vocabulary.value)
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        downcast_ids = to_binary(token_ids.astype(dtype), offsets)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": downcast_ids})


def _count(batches: _Batches, dtype: np.dtype) -> _Batches:
    for batch in slice_batches(batches, "ids", SLICE_BYTES):
        counts = np.bincount(from_binary(batch["ids"], dtype)[0])
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_batches(
    batches: _Batches, dtype: np.dtype, ranking: np.ndarray, last_ids: np.ndarray
) -> _Batches:
    rank_by_id = np.zeros(ranking.max(initial=0) + 1, "<u4")
    rank_by_id[ranking] = np.arange(len(ranking))
    for batch in slice_batches(batches, "ids", _BLOCK_BYTES):
        token_ids, offsets = from_binary(batch["ids"], dtype)
        control, data = stream_vbyte.encode(rank_by_id.take(token_ids), offsets)
        yield pa.record_batch(
            {
                "shard": np.searchsorted(last_ids, batch["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n": np.diff(offsets),
                "control": to_binary(*control),
                "data": to_binary(*data),
            }
        )


def _write_shard(batches: _Batches, folder: str) -> _Batches:
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    filename = f"tokens-{shard:06}.svb"
    block_token_counts = []

    def iter_blocks() -> Iterator[bytes]:
        for batch in slice_batches(
            itertools.chain([first_batch], batches), "data", _BLOCK_BYTES
        ):
            counts = batch["n"].to_numpy().astype("<i8")
            control, data = (
                from_binary(batch[column], np.uint8)[0]
                for column in ("control", "data")
            )
            block_token_counts.append(counts.sum())
            yield struct.pack(
                _BLOCK_HEADER, _MAGIC, len(batch), len(control), len(data)
            )
            yield b"".join(
                [batch["doc_id"].to_numpy().astype("<i8"), counts, control, data]
            )

    write_file_atomically(open_folder(folder), filename, iter_blocks())
    yield pa.record_batch(
        {
            "shard": first_batch["shard"][:1],
            "file": [filename],
            "n_tokens": [sum(block_token_counts)],
        }
    )


def _read_shards(batches: _Batches, folder: str, ranking: np.ndarray) -> _Batches:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        start = shard["start"]
        end = shard["start"] + shard["n_tokens"]
        with open_folder(folder).open_input_stream(shard["file"]) as file:
            while start < end:
                doc_ids, counts, ranks = _read_block(file)
                offsets = lengths_to_offsets(counts)
                token_ids = to_binary(ranking.take(ranks), offsets)
                columns = [doc_ids, start + offsets[:-1], counts, token_ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += offsets[-1]


def _read_block(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def read_exact(size: int) -> bytes:
        if len(buffer := file.read(size)) < size:
            raise ValueError("a token file is cut short")
        return buffer

    header = read_exact(struct.calcsize(_BLOCK_HEADER))
    magic, num_docs, control_bytes, data_bytes = struct.unpack(_BLOCK_HEADER, header)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    doc_ids, counts = np.frombuffer(read_exact(16 * num_docs), "<i8").reshape(
        2, num_docs
    )
    return (
        doc_ids,
        counts,
        stream_vbyte.decode(read_exact(control_bytes), read_exact(data_bytes), counts),
    )
