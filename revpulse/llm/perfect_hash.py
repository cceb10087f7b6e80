"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

from collections.abc import Sequence

import numpy as np
import xxhash

from revpulse.errors import ConfigurationError

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto the slots ``0..n-1``. Unknown keys map to an arbitrary slot.

    Keys are hashed into small buckets. In descending size order, each bucket is assigned the first seed that maps its
    keys to free slots. Single-key buckets store a remaining free slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = _hash_keys(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ConfigurationError(
                "a perfect hash needs at least one key and no key twice"
            )
        self.size = len(keys)
        self.seeds = np.zeros(self.size // _KEYS_PER_BUCKET + 1, np.int64)
        hashes = hashes[np.argsort(self._buckets(hashes))]
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupancy = np.zeros(self.size, np.int64)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(hashes[bucket_sizes == size].reshape(-1, size), occupancy)
        self.seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(occupancy == 0)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot for each key."""
        hashes = _hash_keys(keys)
        seeds = self.seeds[self._buckets(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._landing(hashes, seeds.astype(np.uint64))
        )

    def _displace(self, pending: np.ndarray, occupancy: np.ndarray) -> None:
        """Find collision-free seeds for equal-sized buckets, given as rows of hashes, by trying seeds in order."""
        seed = 0
        while len(pending):
            slots = self._landing(pending, np.full(1, seed, np.uint64))
            np.add.at(occupancy, slots, 1)
            collision_free = (occupancy[slots] == 1).all(axis=1)
            np.subtract.at(occupancy, slots[~collision_free], 1)
            self.seeds[self._buckets(pending[collision_free, 0])] = seed
            pending, seed = pending[~collision_free], seed + 1

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self.seeds)).astype(np.int64)

    def _landing(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (seeds * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93
        return ((mixed >> 32) % self.size).astype(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
