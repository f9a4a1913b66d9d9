"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger 2009).

Keys are hashed into small buckets. Each bucket stores a *pilot*: a seed that hashes its keys to slots without
collisions or, for a single-key bucket, the bitwise complement of the slot. n keys fill exactly n slots.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from foldgrade.llm.arrays import mix64, lengths_to_offsets

_KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def assign_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (mix64(~keys) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def assign_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed_slots = mix64(keys ^ mix64(pilots.astype(np.uint64))) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct ``keys``, largest buckets first, trying each seed on all buckets of a size."""
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("keys must be distinct")
    bucket_ids = assign_buckets(keys, len(keys))
    sizes = np.bincount(bucket_ids, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(bucket_ids, kind="stable")]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), "<i4")
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count()
        while len(pending):
            pilot = np.array([next(seeds)])
            slots = assign_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                pilot,
                len(keys),
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros(len(candidates) * size, bool)
            is_first_occurrence[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            accepted = candidates[is_first_occurrence.reshape(-1, size).all(axis=1)]
            pilots[pending[accepted]], occupied[slots[accepted]] = pilot, True
            pending = np.delete(pending, accepted)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
