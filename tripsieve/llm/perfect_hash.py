"""A minimal perfect hash function for 64-bit fingerprints, using hash-and-displace.

Fingerprints are assigned to small buckets, each with a pilot: a seed that maps its members to
free slots or, if negative, encodes the slot of its only member. As a result, n keys fill exactly
n slots, the function uses two bytes per key, and a lookup reads one pilot.
"""

import numpy as np

from tripsieve.llm.words import mix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash integer keys to fingerprints. Distinct keys never collide."""
    return mix64(np.asarray(keys, np.int64).view(np.uint64))


def bucket_count(size: int) -> int:
    return size // _KEYS_PER_BUCKET + 1


def bucket_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(bucket_count(size))).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each fingerprint's slot, given the pilot of its bucket."""
    displaced = mix64(hashes ^ mix64(pilots.astype(np.uint64))) % np.uint64(size)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct fingerprints. Large buckets are placed first, while most slots are free."""
    size = len(hashes)
    if len(np.unique(hashes)) < size:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = bucket_indices(hashes, size)
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(size), PILOT_DTYPE)
    is_occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[buckets[pending]] += 1
            candidate_slots = slot_indices(
                hashes[pending], pilots[buckets[pending]], size
            )
            _, inverse, slot_counts = np.unique(
                candidate_slots, return_inverse=True, return_counts=True
            )
            has_collision = np.isin(
                buckets[pending],
                buckets[
                    pending[is_occupied[candidate_slots] | (slot_counts[inverse] > 1)]
                ],
            )
            is_occupied[candidate_slots[~has_collision]] = True
            pending = pending[has_collision]
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
