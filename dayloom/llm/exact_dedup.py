"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they are identical after removing ASCII whitespace. Their SHA-256 digests
are hash-partitioned into buckets, each with a filter of its live digests. A filter miss means the
text is new, so no stored content is read; a hit is verified against the bucket's stored content.
A filter that overflows is rebuilt at twice the size from the bucket's stored keys.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from operator import itemgetter
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dayloom.llm.cuckoo import CuckooFilter
from dayloom.llm.frames import (
    compute_num_groups,
    hash_bucket,
    select_id_and_text,
    named,
    total,
)
from dayloom.workspace import materialize

_WHITE_SPACE = b" \t\n\v\f\r"
_BUCKET_BYTES = 8 * 2**20
_BUCKETS_PER_TASK = 8
_KEY_BYTES = 400

# Each row is either a distinct text with its copy count and canonical id, or a bucket's filter.
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "copies": pa.int64(),
        "length": pa.int64(),
        "keep_id": pa.int64(),
        "filter": pa.binary(),
    }
)
_KEY_COLUMNS = ["digest", "copies", "length", "keep_id"]
_MEMBERS_SCHEMA = "doc_id bigint, digest binary, length bigint"
_TABLES = ["members", "keys", "contents", "filters"]

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of live documents by content. Every update returns a new index.

    `members` has one row per live document, `keys` and `contents` one per distinct text, and
    `filters` one per bucket in use.
    """

    members: DataFrame
    keys: DataFrame
    contents: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Return an empty index."""
        entries = spark.createDataFrame([], from_arrow_schema(_ENTRY_SCHEMA)).limit(0)
        return cls(
            spark.createDataFrame([], _MEMBERS_SCHEMA).limit(0),
            *_split_entries(entries),
            buckets=0,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by `save`."""
        tables = [spark.read.parquet(f"{folder}/{name}") for name in _TABLES]
        return cls(*tables, spark.read.parquet(f"{folder}/layout").first()["buckets"])

    def save(self, folder: str) -> None:
        """Write the index to a new folder, excluding the content of deleted texts."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        layout = self.keys.sparkSession.range(1).select(
            lit(self.buckets).alias("buckets")
        )
        layout.write.parquet(f"{folder}/layout")

    def insert(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> Self:
        """Insert documents. Stored content is read only for filter hits and is never rewritten.

        Duplicates are pre-aggregated map-side to limit skew, so even a text that makes up a third
        of the input is shuffled once per task. Buckets are added when the existing ones would grow
        too large.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        members = materialize(texts.mapInArrow(_members, _MEMBERS_SCHEMA))
        estimated_bytes = (
            total(members, col("length") + _KEY_BYTES) + self.keys.count() * _KEY_BYTES
        )
        required_buckets = compute_num_groups(docs, estimated_bytes, _BUCKET_BYTES)
        num_buckets = (
            required_buckets if required_buckets > 2 * self.buckets else self.buckets
        )

        incoming = texts.mapInArrow(
            _preaggregate_duplicates, from_arrow_schema(_ENTRY_SCHEMA)
        )
        rows = incoming.withColumn("arrives", lit(True))
        if self.buckets:
            existing = self.keys.join(self._contents_hit_by(members), "digest", "left")
            rows = rows.unionByName(existing, allowMissingColumns=True)
        if self.buckets == num_buckets:
            rows = rows.unionByName(self.filters, allowMissingColumns=True)
        entries = (
            rows.withColumn(
                "bucket", coalesce("bucket", hash_bucket(num_buckets, "digest"))
            )
            .repartition(
                compute_num_groups(docs, num_buckets, _BUCKETS_PER_TASK), "bucket"
            )
            .sortWithinPartitions("bucket", asc_nulls_first("arrives"))
            .mapInArrow(_upsert_buckets, from_arrow_schema(_ENTRY_SCHEMA))
        )
        keys, contents, filters = _split_entries(materialize(entries))
        return type(self)(
            self.members.union(members),
            keys,
            self.contents.union(contents),
            filters,
            num_buckets,
        )

    def delete(self, docs: DataFrame, id_column: str = "doc_id") -> Self:
        """Delete documents by id, ignoring unknown ids.

        A digest is evicted from its filter when its last copy is deleted. Until then, the longest
        remaining copy is canonical, with ties broken by smallest id.
        """
        ids = docs.select(named(id_column).alias("doc_id"))
        members = materialize(self.members.join(ids, "doc_id", "anti"))
        affected_digests = (
            self.members.join(ids, "doc_id", "semi").select("digest").distinct()
        )
        canonical_id = max_by("doc_id", struct("length", bitwise_not("doc_id")))
        updated_keys = materialize(
            members.join(affected_digests, "digest", "semi")
            .groupBy("digest")
            .agg(count("*"), F.max("length"), canonical_id)
            .toDF(*_KEY_COLUMNS)
        )
        deleted_digests = materialize(
            affected_digests.join(updated_keys, "digest", "anti")
        )
        return replace(
            self,
            members=members,
            keys=materialize(
                self.keys.join(affected_digests, "digest", "anti").union(updated_keys)
            ),
            contents=self.contents.join(deleted_digests, "digest", "anti"),
            filters=materialize(
                self._with_filters(
                    deleted_digests, _evict_digests, "bucket bigint, filter binary"
                )
            ),
        )

    def lookup(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return doc_id and keep_id (the canonical live document with the same text, or null)."""
        texts = select_id_and_text(docs, id_column, text_column)
        queries = texts.mapInArrow(
            _normalize_and_hash, f"{_MEMBERS_SCHEMA}, content binary"
        )
        hit_contents = self._contents_hit_by(
            texts.mapInArrow(_members, _MEMBERS_SCHEMA)
        )
        candidates = materialize(
            hit_contents.join(self.keys.select("digest", "keep_id"), "digest")
        )
        return queries.join(candidates, ["digest", "content"], "left").select(
            "doc_id", "keep_id"
        )

    def groups(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 for every live document."""
        return self.members.join(self.keys, "digest").select(
            "doc_id",
            "keep_id",
            col("copies").alias("group_size"),
            (col("doc_id") == col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _contents_hit_by(self, df: DataFrame) -> DataFrame:
        hits = self._with_filters(
            df.select("digest").distinct(), _probe_filters, "digest binary"
        )
        return self.contents.join(materialize(hits), "digest", "semi")

    def _with_filters(self, digests: DataFrame, func, schema: str) -> DataFrame:
        bucketed = digests.withColumn(
            "bucket", hash_bucket(max(1, self.buckets), "digest")
        )
        cogrouped = self.filters.groupBy("bucket").cogroup(bucketed.groupBy("bucket"))
        return cogrouped.applyInArrow(func, schema)


def find_exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Among duplicates, the text with the most code points is kept, with ties broken by smallest id.
    Null, empty and blank texts are all equal. Texts are compared in full, regardless of length.
    Each occurrence of a repeated row is returned and counted, and is `kept` if its id is. Rows with
    a null id are dropped. Empty input produces empty output.
    """
    return (
        DigestIndex.empty(docs.sparkSession)
        .insert(docs, id_column, text_column)
        .groups()
    )


def _split_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        entries.where(col("digest").isNotNull()).select(*_KEY_COLUMNS),
        entries.where(col("content").isNotNull()).select("digest", "content"),
        entries.where(col("filter").isNotNull()).select("bucket", "filter"),
    )


def _normalize_and_hash(batches: _Batches) -> _Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        contents = [text.translate(None, _WHITE_SPACE) for text in texts]
        digests = [hashlib.sha256(content).digest() for content in contents]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": pa.array(digests, pa.binary()),
                "length": pc.utf8_length(batch["text"]).cast(pa.int64()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def _members(batches: _Batches) -> _Batches:
    return (batch.drop_columns("content") for batch in _normalize_and_hash(batches))


def _preaggregate_duplicates(batches: _Batches) -> _Batches:
    """Merge duplicate texts, buffering repeated ones across batches within a memory budget."""
    entries = {}
    for batch in _normalize_and_hash(batches):
        for row in batch.rename_columns({"doc_id": "keep_id"}).to_pylist():
            row["copies"] = 1
            if (entry := entries.setdefault(row["content"], row)) is not row:
                _merge_duplicate(entry, row)
        remaining_bytes, to_flush = _BUCKET_BYTES, []
        for entry in sorted(entries.values(), key=itemgetter("copies"), reverse=True):
            remaining_bytes -= len(entry["content"]) + _KEY_BYTES
            if remaining_bytes < 0 or entry["copies"] == 1:
                to_flush.append(entries.pop(entry["content"]))
        yield pa.RecordBatch.from_pylist(to_flush, _ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(list(entries.values()), _ENTRY_SCHEMA)


def _merge_duplicate(entry: dict, duplicate: dict) -> None:
    entry["copies"] += duplicate["copies"]
    if (duplicate["length"], -duplicate["keep_id"]) > (
        entry["length"],
        -entry["keep_id"],
    ):
        entry.update(length=duplicate["length"], keep_id=duplicate["keep_id"])


def _upsert_buckets(batches: _Batches) -> _Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, bucket_rows in itertools.groupby(rows, itemgetter("bucket")):
        yield pa.RecordBatch.from_pylist(
            _upsert_bucket(bucket, bucket_rows), _ENTRY_SCHEMA
        )


def _upsert_bucket(bucket: int, rows: Iterable[dict]) -> list[dict]:
    """Upsert incoming rows into a bucket. Its filter and existing keys must come first in `rows`.

    Return the updated filter and all of the bucket's keys, with content for new keys only.
    """
    cuckoo, existing, entries = None, [], {}
    for row in rows:
        digest = row["digest"]
        if digest is None:
            cuckoo = CuckooFilter(row["filter"])
        elif not row["arrives"]:
            existing.append(entries.setdefault(digest, row))
        else:
            cuckoo = cuckoo or CuckooFilter.holding(entries)
            if digest in cuckoo and _is_confirmed_duplicate(entries.get(digest), row):
                _merge_duplicate(entries[digest], row)
                continue
            entries[digest] = row
            if not cuckoo.add(digest):
                cuckoo = CuckooFilter.holding(entries, 2 * cuckoo.nests)
    for entry in existing:
        entry["content"] = None
    filter_bytes = bytes(cuckoo or CuckooFilter.holding(entries))
    return [*entries.values(), {"bucket": bucket, "filter": filter_bytes}]


def _is_confirmed_duplicate(entry: dict | None, incoming: dict) -> bool:
    if entry and entry["content"] != incoming["content"]:
        raise ValueError(
            f"the index holds other content for digest {incoming['digest'].hex()}"
        )
    return entry is not None


def _probe_filters(filters: pa.Table, asked: pa.Table) -> pa.Table:
    cuckoo = CuckooFilter(filters["filter"][0].as_py()) if len(filters) else ()
    hits = [digest for digest in asked["digest"].to_pylist() if digest in cuckoo]
    return pa.table({"digest": pa.array(hits, pa.binary())})


def _evict_digests(filters: pa.Table, dead: pa.Table) -> pa.Table:
    cuckoo = CuckooFilter(filters["filter"][0].as_py())
    for digest in dead["digest"].to_pylist():
        cuckoo.remove(digest)
    return pa.table({"bucket": filters["bucket"], "filter": [bytes(cuckoo)]})
