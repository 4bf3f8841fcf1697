"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A key is a pair of independent 64-bit hashes. The first selects a bucket of two keys on average, and
the bucket's *pilot* determines which slots its keys map to. There are exactly as many slots as keys.
"""

import numpy as np

from hitloom.llm.batches import sizes_to_offsets, rehash_keys

PILOT_TYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, each with one pilot, in a table of ``num_keys`` keys."""
    return num_keys // 2 + 1


def assign_buckets(first_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (rehash_keys(first_hashes) % np.uint64(bucket_count(num_keys))).astype(
        np.int64
    )


def compute_slots(
    first_hashes: np.ndarray,
    second_hashes: np.ndarray,
    pilots: np.ndarray,
    num_keys: int,
) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot encodes the slot of a single-key bucket."""
    hashed_slots = rehash_keys(
        rehash_keys(first_hashes, np.maximum(pilots, 0)) ^ second_hashes
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to slots without collisions, placing the largest buckets first."""
    num_keys = len(first_hashes)
    buckets = assign_buckets(first_hashes, num_keys)
    order = np.lexsort((second_hashes, first_hashes, buckets))
    if (
        (np.diff(first_hashes[order]) == 0) & (np.diff(second_hashes[order]) == 0)
    ).any():
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    is_free = np.ones(num_keys, bool)
    slot_to_key = np.empty(num_keys, np.int64)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[pending] += 1
            key_indices = order[bucket_offsets[pending, None] + np.arange(bucket_size)]
            slots = compute_slots(
                first_hashes[key_indices],
                second_hashes[key_indices],
                pilots[pending, None],
                num_keys,
            )
            slot_to_key[slots] = key_indices
            is_placed = (is_free[slots] & (slot_to_key[slots] == key_indices)).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pending = pending[~is_placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
