"""A log-frequency Bloom filter (Talbot and Osborne, *Smoothed Bloom filter language models*, 2007).

A count is quantized to a level on a logarithmic scale, and its key is inserted once for each level up
to that. A lookup probes successive levels until the first miss, so it can only overestimate the level,
and each additional false positive is exponentially less likely. All bits of an entry lie in one 64-bit
word, which makes a probe a single memory access. The filter consists of independently built shards.
"""

import math
from typing import NamedTuple

import numpy as np

from hitloom.llm.batches import rehash_keys

_BITS_SET_PER_KEY = 5
# Small enough for a probe's intermediate arrays to fit in the CPU cache.
_KEYS_PER_PROBE = 1 << 14


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys, returning shard ids that are non-decreasing in the key."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


class Codebook(NamedTuple):
    """Quantization table: the minimum count per level (from 1) and the estimated count per level (from 0)."""

    floors: np.ndarray
    estimates: np.ndarray

    @classmethod
    def with_base(cls, base: float) -> "Codebook":
        """Build levels whose lower bounds grow by a factor of ``base``, with their midpoints as estimates."""
        lower_bounds = np.unique(
            np.ceil(base ** np.arange(math.ceil(63 / math.log2(base)) + 1))
        )
        return cls(
            lower_bounds[:-1],
            np.append(0.0, (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2),
        )


class Filter(NamedTuple):
    """A sharded Bloom filter: ``words`` holds the concatenated shards and ``bounds`` their offsets."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        codebook: Codebook,
        bits_per_entry: float,
    ) -> "Filter":
        """Build one shard sized for these distinct keys. Twelve bits per entry give about 1% false positives."""
        levels = np.searchsorted(codebook.floors, counts, side="right")
        num_words = math.ceil(levels.sum() * bits_per_entry / 64) + 1
        shard = cls(np.zeros(num_words, np.uint64), np.array([0, num_words]))
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(shard.words, *shard._entries(keys, level))
        return shard

    def counts(self, keys: np.ndarray, codebook: Codebook) -> np.ndarray:
        """Return the estimated count of each key."""
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        for level in range(1, len(codebook.estimates)):
            if not len(active_indices):
                break
            chunks = np.split(
                keys[active_indices],
                range(_KEYS_PER_PROBE, len(active_indices), _KEYS_PER_PROBE),
            )
            active_indices = active_indices[
                np.concatenate([self._holds(chunk, level) for chunk in chunks])
            ]
            levels[active_indices] = level
        return codebook.estimates[levels]

    def _holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        word_indices, masks = self._entries(keys, level)
        return self.words.take(word_indices) & masks == masks

    def _entries(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        hashes = rehash_keys(keys, level)
        starts = self.bounds[shard_ids]
        word_indices = starts + (
            (hashes >> 32).view(np.int64) * (self.bounds[shard_ids + 1] - starts) >> 32
        )
        masks = np.zeros(len(keys), np.uint64)
        for i in range(_BITS_SET_PER_KEY):
            masks |= np.uint64(1) << (hashes >> 6 * i & 63)
        return word_indices, masks
