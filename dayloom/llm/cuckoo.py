"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over digests."""

import struct
from array import array
from collections.abc import Collection
from typing import Self

_BUCKET_SIZE = 4
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set of digests with no false negatives and about 1 in 8,000 false positives.

    Each digest is stored as a 16-bit fingerprint in one of two four-slot buckets. Either bucket
    index can be derived from the other and the fingerprint. Zero marks an empty slot, and `nests`
    is the number of buckets.
    """

    def __init__(self, table: bytes):
        self._slots = array("H", table)
        self.nests = len(self._slots) // _BUCKET_SIZE

    @classmethod
    def holding(cls, digests: Collection[bytes], nests: int = 16) -> Self:
        """Build a filter from `digests`, doubling `nests` (a power of two) until they all fit."""
        while True:
            cuckoo = cls(bytes(2 * _BUCKET_SIZE * nests))
            if all(map(cuckoo.add, digests)):
                return cuckoo
            nests *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which loses an entry and requires a rebuild."""
        fingerprint, buckets = self._locate(digest)
        for kick in range(_MAX_KICKS):
            if (free_slot := self._find(0, buckets)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim = buckets[0] * _BUCKET_SIZE + (fingerprint + kick) % _BUCKET_SIZE
            fingerprint, self._slots[victim] = self._slots[victim], fingerprint
            buckets = (self._other_nest(buckets[0], fingerprint),)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest, which must have been inserted."""
        self._slots[self._find(*self._locate(digest))] = 0

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, ...]]:
        bucket_hash, fingerprint = struct.unpack_from("<QH", digest)
        bucket = bucket_hash % self.nests
        fingerprint = fingerprint or 1
        return fingerprint, (bucket, self._other_nest(bucket, fingerprint))

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.nests

    def _find(self, value: int, nests: tuple[int, ...]) -> int | None:
        for bucket in nests:
            slots = self._slots[bucket * _BUCKET_SIZE : (bucket + 1) * _BUCKET_SIZE]
            if value in slots:
                return bucket * _BUCKET_SIZE + slots.index(value)
        return None
