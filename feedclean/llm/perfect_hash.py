"""A minimal perfect hash function that maps n keys to slots 0 to n - 1 with a two-step lookup.

A key is first hashed to one of n buckets. The bucket's *pilot* is a seed under which all its keys
hash to free slots or, if it is negative, encodes the slot of its only key (Belazzougui, Botelho and
Dietzfelbinger, "Hash, displace, and compress", 2009). Keys are rows of 64-bit integers.
"""

import numpy as np

from feedclean.llm.arrays import GOLDEN_RATIO_64, mix64

_BUCKET_SEED, _FINGERPRINT_SEED = 0, -1


def _hash_keys(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    hashes = np.full(len(keys), seeds, np.int64).view(np.uint64) * GOLDEN_RATIO_64
    for column in keys.T:
        hashes = mix64(hashes + GOLDEN_RATIO_64 + column.view(np.uint64))
    return hashes


def _places(keys: np.ndarray, seeds: np.ndarray | int, size: int) -> np.ndarray:
    return (_hash_keys(keys, seeds) % np.uint64(size)).view(np.int64)


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint to store in each key's slot, used to reject unknown keys."""
    return _hash_keys(keys, _FINGERPRINT_SEED)


def compute_buckets(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket, which indexes its pilot, in a hash function over ``size`` keys."""
    return _places(keys, _BUCKET_SEED, size)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its pilot."""
    return np.where(pilots < 0, ~pilots, _places(keys, pilots, size))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find collision-free pilots for distinct keys, processing the largest buckets first."""
    size = len(keys)
    buckets = compute_buckets(keys, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    pilots = np.zeros(size, np.int32)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
        pilot = 0
        while len(pending):
            pilot += 1
            slots = _places(keys[pending], pilot, size)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            colliding_buckets = buckets[
                pending[occupied[slots] | (slot_counts[inverse] > 1)]
            ]
            placed = ~np.isin(buckets[pending], colliding_buckets)
            occupied[slots[placed]] = True
            pilots[buckets[pending[placed]]] = pilot
            pending = pending[~placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
