"""A merge-on-read table that supports upserts and returns the latest row per key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from dayloom.operators.groups import get_latest_per_key
from dayloom.schemas import STRING, concat_schemas, required
from dayloom.sinks.tables import Table

_SEGMENT_COLUMN = "segment"

# Keys are broadcast as 64-bit hashes, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Automatic compaction rewrites the base only once the deltas reach this fraction of its row count.
_MAJOR_COMPACTION_RATIO = 0.25


class _Segment(NamedTuple):
    """The partition created by write `last`, covering writes `first` through `last`."""

    last: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.last:010}-from-{self.first}"


class KeyedTable:
    """A table with one row per key: the greatest by `newest_by`, with ties going to the last write.

    The table is created if it does not exist. Each upsert writes a new delta partition, and `read`
    deduplicates by key. Once there are more than `max_deltas`, the deltas are compacted into a new
    partition that supersedes the old ones as soon as it is visible. Partitions are never modified
    or deleted, so an interruption loses no data and concurrent readers are unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        self._keys = list(keys)
        self._newest_by = newest_by
        self._max_deltas = max_deltas
        stored_schema = concat_schemas(schema, required(segment=STRING))
        self._table = Table(
            spark, name, stored_schema, (_SEGMENT_COLUMN,)
        ).create_if_absent()

    def read(self, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(_get_live_segments(self._segments()), max_broadcast_keys)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert a batch, dropping rows with null keys. Stored rows are read only for compaction.

        A row replaces only an older one, so batches may arrive out of order or more than once.
        """
        valid_updates = updates.dropna(subset=self._keys).withColumn(
            _SEGMENT_COLUMN, lit("")
        )
        self._add(self._newest(valid_updates), covering=[])
        live = _get_live_segments(self._segments())
        if len(live) > 1 + self._max_deltas:
            base_count, delta_count = (
                self._rows(segments).count() for segments in (live[:1], live[1:])
            )
            self._compact(
                live
                if delta_count >= _MAJOR_COMPACTION_RATIO * base_count
                else live[1:]
            )

    def compact(self) -> None:
        """Merge all deltas into a new base."""
        if len(live := _get_live_segments(self._segments())) > 1:
            self._compact(live)

    def covered_segments(self) -> list[str]:
        """List the `segment` values superseded by compaction, for the table owner to drop."""
        segments = self._segments()
        return sorted(
            segment.name
            for segment in set(segments) - set(_get_live_segments(segments))
        )

    def _compact(self, segments: list[_Segment]) -> None:
        self._add(self._merged(segments, MAX_BROADCAST_KEYS), covering=segments)

    def _add(self, df: DataFrame, covering: list[_Segment]) -> None:
        write_id = max((segment.last for segment in self._segments()), default=0) + 1
        new_segment = _Segment(write_id, covering[0].first if covering else write_id)
        self._table.replace_partitions(
            df.withColumn(_SEGMENT_COLUMN, lit(new_segment.name))
        )

    def _merged(self, segments: list[_Segment], max_broadcast_keys: int) -> DataFrame:
        """Deduplicate by key, without shuffling the whole first segment if the deltas are small.

        Hash collisions are safe: a row that only shares a changed key's hash is returned unchanged.
        """
        base = self._rows(segments[:1])
        deltas = self._rows(segments[1:])
        if len(segments) < 2:
            return base.drop(_SEGMENT_COLUMN)
        if deltas.count() > max_broadcast_keys:
            return self._newest(base.union(deltas))
        changed_hashes = broadcast(
            deltas.select(xxhash64(*self._keys).alias("_changed"))
        )
        is_changed = xxhash64(*self._keys) == col("_changed")
        merged = self._newest(
            base.join(changed_hashes, is_changed, "left_semi").union(deltas)
        )
        return (
            base.join(changed_hashes, is_changed, "left_anti")
            .drop(_SEGMENT_COLUMN)
            .union(merged)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, self._keys, [*self._newest_by, _SEGMENT_COLUMN]
        ).drop(_SEGMENT_COLUMN)

    def _rows(self, segments: list[_Segment]) -> DataFrame:
        return self._table.read().filter(
            col(_SEGMENT_COLUMN).isin([segment.name for segment in segments])
        )

    def _segments(self) -> list[_Segment]:
        names = (partition.partition("=")[2] for partition in self._table.partitions())
        return sorted(_Segment(*map(int, name.split("-from-"))) for name in names)


def _get_live_segments(segments: list[_Segment]) -> list[_Segment]:
    """Return the segments not superseded by a later one, oldest first."""
    live = []
    for segment in reversed(segments):
        if not live or segment.last < live[0].first:
            live.insert(0, segment)
    return live
