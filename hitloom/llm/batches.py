"""Slice, tokenize and hash Arrow batches inside tasks, in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The seed of Spark's xxhash64.
HASH_SEED = 42

_CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64

# Byte classes: a token is a run of bytes of the same nonzero class.
_WORD_CLASSES = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
_TERM_CLASSES = _WORD_CLASSES + np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)], np.uint8
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``, which index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct token."""
        return hash_values(to_bytes_list(self.distinct))


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows with these byte sizes into consecutive slices of a few megabytes; an oversized row stays whole."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes + _ROW_BYTES) // _CHUNK_BYTES)) + 1
    )
    return (
        slice(int(start), int(end))
        for start, end in pairwise([0, *split_points, len(sizes)])
        if end > start
    )


def lots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of a few megabytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(pc.binary_length(batch["text"]).to_numpy())
        )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition that is sorted by an integer ``key``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_points = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *split_points, len(batch)])
                if end > start
            )

    return groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at ``offsets`` given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list; for short values this is many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def unpack_numbers(values: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Decode a binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return _tokenize(pc.ascii_lower(texts), _WORD_CLASSES)


def split_terms(texts: pa.Array) -> Tokens:
    """Tokenize into lowercase words, with runs of ASCII punctuation as separate tokens."""
    return _tokenize(pc.utf8_lower(texts), _TERM_CLASSES)


def _tokenize(texts: pa.Array, class_table: np.ndarray) -> Tokens:
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = class_table[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != 0
    encoded = to_binary_array(data, boundaries).filter(is_token).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_token], offsets),
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def rehash_keys(keys: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Derive a well-distributed 64-bit hash from each key and salt, using the SplitMix64 constants."""
    mixed = keys + np.atleast_1d(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
