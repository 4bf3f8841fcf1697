"""The files of a token store, as tasks and training processes see them.

===================  ==========================================================================
``ids/<shard>``      raw little-endian token ids, document after document by ascending ``doc_id``
``index/<part>``     the number of keys (64 bits), the pilots of their perfect hash, a record per slot
``contents/``        a Parquet list of the documents
``store.json``       the id type and the number of index parts; written last
===================  ==========================================================================

A document's key is its ``doc_id`` and, for ids that repeat, its ``occurrence`` from 0. Finding it
takes three small reads of one index part, whatever the size of the store. The keys aren't stored:
a 64-bit fingerprint in each record tells the document that was asked for from any other.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from hitloom.llm.batches import hash_values
from hitloom.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    assign_buckets,
    find_pilots,
    compute_slots,
)

SETTINGS_FILE = "store.json"
# A key's two hashes are those of its text, "<doc_id>:<occurrence>", behind these prefixes.
KEY_PREFIXES = {"route": "route ", "fingerprint": "fingerprint "}
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_SIZE_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class TokenFiles:
    """A store at ``uri``, on any file system that Arrow supports."""

    uri: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, uri: str) -> "TokenFiles":
        """The complete store at an address or an absolute local path."""
        system, root = _resolve_filesystem(uri)
        with system.open_input_stream(f"{root}/{SETTINGS_FILE}") as settings:
            return cls(uri, **json.loads(settings.read()))

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """One document's ids in constant time; none if the store doesn't hold it."""
        key = f"{'' if doc_id is None else doc_id}:{occurrence}"
        route, fingerprint = hash_values(
            (prefix + key).encode() for prefix in KEY_PREFIXES.values()
        ).view(np.int64)
        with self.reader("index", route % self.parts) as index:

            def read(dtype: np.dtype, base: int, places: np.ndarray) -> np.ndarray:
                return np.frombuffer(
                    index.read_at(
                        dtype.itemsize, base + int(places[0]) * dtype.itemsize
                    ),
                    dtype,
                )

            found, records = _probe_index(
                read, np.array([route]), np.array([fingerprint])
            )
        if not len(found):
            return None
        with self.reader("ids", records["shard"][0]) as shard:
            return self.read_ids(shard, records["offset"], records["n_tokens"])

    def read_ids(
        self, shard: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """The ids of several documents of a shard, back to back. Neighbours are read in one go."""
        width = np.dtype(self.id_type).itemsize
        ends = offsets + sizes
        is_gap = offsets[1:] != ends[:-1]
        runs = zip(
            offsets[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
        )
        data = b"".join(
            shard.read_at((end - start) * width, start * width) for start, end in runs
        )
        return np.frombuffer(data, self.id_type, int(sizes.sum()))

    def write_index(self, part: int, routes: np.ndarray, records: np.ndarray) -> None:
        """Write an index part with each record in its key's slot."""
        size = len(routes)
        first = routes.view(np.uint64)
        second = records["fingerprint"].astype(np.uint64)
        pilots = find_pilots(first, second)
        slots = compute_slots(first, second, pilots[assign_buckets(first, size)], size)
        with self.writer("index", part) as index:
            for section in (
                np.array([size], _SIZE_TYPE),
                pilots,
                records[np.argsort(slots)],
            ):
                index.write(section.tobytes())

    def reader(self, folder: str, number: int) -> pa.NativeFile:
        """A shard or an index part, open for random access."""
        system, root = _resolve_filesystem(self.uri)
        return system.open_input_file(f"{root}/{folder}/{number:07d}")

    @contextmanager
    def writer(self, folder: str, number: int) -> Iterator[pa.NativeFile]:
        """A shard or an index part that gets its name when it is whole, so that a task can be tried again."""
        system, root = _resolve_filesystem(self.uri)
        system.create_dir(f"{root}/{folder}")
        draft = f"{root}/{folder}/.draft-{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as stream:
            yield stream
        system.move(draft, f"{root}/{folder}/{number:07d}")


def find_records(
    index: bytes, routes: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of many keys a loaded index part holds, and their records."""

    def read(dtype: np.dtype, base: int, places: np.ndarray) -> np.ndarray:
        return np.frombuffer(index, dtype, (len(index) - base) // dtype.itemsize, base)[
            places
        ]

    return _probe_index(read, routes, fingerprints)


def _probe_index(
    read: Callable[[np.dtype, int, np.ndarray], np.ndarray],
    routes: np.ndarray,
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    size = int(read(_SIZE_TYPE, 0, np.zeros(1, int))[0])
    if not size:
        return np.zeros(0, int), np.zeros(0, INDEX_RECORD_DTYPE)
    first = routes.view(np.uint64)
    second = fingerprints.view(np.uint64)
    pilots = read(PILOT_TYPE, _SIZE_TYPE.itemsize, assign_buckets(first, size))
    records_base = _SIZE_TYPE.itemsize + bucket_count(size) * PILOT_TYPE.itemsize
    records = read(
        INDEX_RECORD_DTYPE, records_base, compute_slots(first, second, pilots, size)
    )
    found = np.flatnonzero(records["fingerprint"] == fingerprints)
    return found, records[found]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
