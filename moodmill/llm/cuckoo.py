"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014)."""

from array import array
from collections.abc import Collection

_SLOTS = 4
_MAX_KICKS = 200
_EMPTY = 0


class CuckooFilter:
    """A set of 16-bit fingerprints, each stored in one of two candidate buckets of four slots.

    It has no false negatives, and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, num_buckets: int = 16):
        """``num_buckets`` must be a power of two."""
        self.nests = num_buckets
        self._slots = array("H", bytes(2 * _SLOTS * num_buckets))

    @classmethod
    def holding(cls, digests: Collection[bytes], num_buckets: int) -> "CuckooFilter":
        """Build a filter from ``digests``, doubling ``num_buckets`` until they all fit."""
        while True:
            cuckoo_filter = cls(num_buckets)
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        cuckoo_filter = cls(len(data) // (2 * _SLOTS))
        cuckoo_filter._slots = array("H", data)
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._place(digest)
        return self._find(fingerprint, bucket, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow: a fingerprint was lost, and the filter must be rebuilt."""
        fingerprint, bucket = self._place(digest)
        for kick in range(_MAX_KICKS):
            free_slot = self._find(_EMPTY, bucket, fingerprint)
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = _SLOTS * bucket + (fingerprint + kick) % _SLOTS
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other_nest(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Removing an absent one could delete another digest's fingerprint."""
        fingerprint, bucket = self._place(digest)
        self._slots[self._find(fingerprint, bucket, fingerprint)] = _EMPTY

    def _place(self, digest: bytes) -> tuple[int, int]:
        bits = int.from_bytes(digest[-8:], "big")
        return bits % 0xFFFF + 1, (bits >> 24) % self.nests

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % self.nests

    def _find(self, value: int, bucket: int, fingerprint: int) -> int | None:
        """Return a slot holding ``value`` in either candidate bucket of ``fingerprint``, or None."""
        for candidate in (bucket, self._other_nest(bucket, fingerprint)):
            for slot in range(_SLOTS * candidate, _SLOTS * (candidate + 1)):
                if self._slots[slot] == value:
                    return slot
        return None
