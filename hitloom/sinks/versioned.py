"""Partitioned tables with atomic commits, for jobs that must be safe to retry or interrupt.

Spark's partition overwrite deletes the old files before it moves the new ones in, and can't tell
a retried write from a new one. Here every write goes to a new directory, and becomes visible only
once a small manifest listing the active directories has been published::

    <path>/<partition column>=<value>/write=<id>/part-*
    <path>/_manifests/<version>.json

A table instance deletes only the files it wrote itself. Superseded data from earlier runs stays
on disk, and ``unreferenced`` lists it for cleanup by a caller with permission to delete it.
"""

import json
import threading
from collections import defaultdict, deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitloom.filesystem import HadoopDirectory
from hitloom.workspace import empty_dataframe

_MANIFEST_DIR = "_manifests"
_STAGING_DIR = "_drafts"

# Number of commits to retain a superseded directory for, so that in-flight reads can finish.
GRACE_COMMITS = 20


class BatchId(NamedTuple):
    """Idempotency key for a commit. Batch numbers must be strictly increasing per writer."""

    writer: str
    number: int


class ConflictError(RuntimeError):
    """Raised when a concurrent writer has replaced directories that this commit was computed from."""


@dataclass(frozen=True)
class Manifest:
    """Table snapshot: active directories, each writer's last batch, progress metadata and the codec for new files."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    compression: str | None = None

    def includes(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.applied.get(batch.writer, -1)

    def partitions(self) -> set[str]:
        """Return the partitions that have an active directory."""
        return set(map(partition_of, self.folders))

    def layers(self) -> dict[str, list[str]]:
        """Return the active directories grouped by partition, oldest first."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders:
            folders_by_partition[partition_of(folder)].append(folder)
        return dict(folders_by_partition)

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the active directories of the given partitions."""
        partition_set = set(partitions)
        return [
            folder for folder in self.folders if partition_of(folder) in partition_set
        ]


def partition_of(folder: str) -> str:
    """Parse the partition value from a directory path, as a string."""
    return unquote(folder.partition("/")[0].partition("=")[2])


def get_partition_values(rows: DataFrame, partition_by: str) -> list[str]:
    """Return the distinct partition values in ``rows`` as strings, one per output directory."""
    return [
        row[0]
        for row in rows.select(F.col(partition_by).cast("string")).distinct().collect()
    ]


class VersionedTable:
    """A manifest-based table with the given ``schema``, partitioned by a single column.

    ``compression`` is the codec for new files. It is saved in the manifest as the default for later writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.compression = compression
        self._folder = HadoopDirectory(spark, path)
        self._committing = threading.Lock()
        self._retired: deque[set[str]] = deque()

    def manifest(self) -> Manifest:
        """Load the latest manifest, or an empty one if nothing has been committed."""
        names = [
            name for name in self._folder.names(_MANIFEST_DIR) if name.endswith(".json")
        ]
        if not names:
            return Manifest()
        return Manifest(
            **json.loads(self._folder.read_text(f"{_MANIFEST_DIR}/{max(names)}"))
        )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given directories. Later commits don't change the result."""
        folders = self.manifest().folders if folders is None else folders
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).select(
            *self.schema.names
        )

    def file_sizes(self, folders: Collection[str]) -> dict[str, list[int]]:
        """Return the size in bytes of each data file in the given directories, grouped by partition."""
        sizes = defaultdict(list)
        for folder in folders:
            sizes[partition_of(folder)] += self._folder.file_sizes(folder)
        return dict(sizes)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to new directories and return their paths. Readers don't see them until they are committed."""
        staging_dir = self._folder.new_name(f"{_STAGING_DIR}/write=")
        writer = rows.select(*self.schema.names).write.format(self.file_format)
        if compression := self.compression or self.manifest().compression:
            writer = writer.option("compression", compression)
        writer.partitionBy(self.partition_by).save(f"{self.path}/{staging_dir}")
        targets = {
            child: staging_dir.replace(_STAGING_DIR, child, 1)
            for child in self._partition_folders(staging_dir)
        }
        for child, target in targets.items():
            self._folder.move_out(staging_dir, child, target)
        self._folder.discard(staging_dir)
        return list(targets.values())

    def commit(
        self,
        added: Collection[str],
        removed: Collection[str] = (),
        batch: BatchId | None = None,
        progress: dict[str, Any] | None = None,
        scratch: Collection[str] = (),
    ) -> None:
        """Atomically add staged directories and remove superseded ones, preserving concurrent appends.

        ``scratch`` lists temporary directories that were staged only as input for this commit.
        """
        removed_set = set(removed)
        with self._committing:
            while not (current := self.manifest()).includes(batch):
                if not removed_set.issubset(current.folders):
                    raise ConflictError(
                        f"{self.path} changed while it was being rewritten"
                    )
                updated = Manifest(
                    version=current.version + 1,
                    folders=[
                        folder
                        for folder in current.folders
                        if folder not in removed_set
                    ]
                    + sorted(added),
                    applied=current.applied | (dict([batch]) if batch else {}),
                    progress=current.progress | (progress or {}),
                    compression=self.compression or current.compression,
                )
                if self._folder.publish(
                    _manifest_name(updated), json.dumps(asdict(updated))
                ):
                    obsolete_folders = {*removed, *scratch}.difference(updated.folders)
                    self._retire(obsolete_folders | {_manifest_name(current)})
                    return

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows in a single commit."""
        self.commit(self.stage(rows), batch=batch)

    def once_per_batch(
        self, write_batch: Callable[[DataFrame, BatchId], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap ``write_batch`` as an idempotent ``foreachBatch`` handler that skips committed micro-batches."""

        def process_batch(rows: DataFrame, batch_number: int) -> None:
            batch = BatchId(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                or "stream",
                batch_number,
            )
            if self.manifest().includes(batch):
                # The batch must still be evaluated, or the query's state store would miss its updates.
                rows.write.format("noop").mode("append").save()
            else:
                write_batch(rows, batch)

        return process_batch

    def release(self) -> None:
        """Immediately delete the superseded directories that this instance wrote. In-flight reads may fail."""
        with self._committing:
            for paths in self._retired:
                for path in paths:
                    self._folder.discard(path)
            self._retired.clear()

    def unreferenced(self) -> list[str]:
        """List the directories on disk that are not in the current manifest, including in-progress writes."""
        parents = [_STAGING_DIR, *self._partition_folders(".")]
        on_disk = {
            f"{parent}/{name}"
            for parent in parents
            for name in self._folder.names(parent)
        }
        return sorted(on_disk.difference(self.manifest().folders))

    def _partition_folders(self, parent: str) -> list[str]:
        return [
            name
            for name in self._folder.names(parent)
            if name.startswith(f"{self.partition_by}=")
        ]

    def _retire(self, paths: set[str]) -> None:
        """Schedule paths for deletion after ``GRACE_COMMITS`` commits. Only those this instance wrote are deleted."""
        self._retired.append(paths)
        if len(self._retired) > GRACE_COMMITS:
            for path in self._retired.popleft():
                self._folder.discard(path)


def _manifest_name(manifest: Manifest) -> str:
    return f"{_MANIFEST_DIR}/{manifest.version:012d}.json"
