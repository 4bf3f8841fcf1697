"""File-based JSON-lines indices, each of which can be replaced atomically during concurrent reads."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from hitloom.operators.documents import quarantine_target
from hitloom.schemas import QUARANTINE_RECORD, record_schema
from hitloom.sinks.versioned import VersionedTable, partition_of


class IndexStore:
    """Index storage that supports streaming appends and rewrites for backfills, rebuilds and compaction.

    ``table`` stores one row per document, with the index name in ``target`` and the JSON in ``value``.

    Erasures and rebuilds rewrite entire indices, so set a ``compression`` codec such as ``"gzip"`` for
    large stores. Later runs reuse the codec, and compressed and uncompressed files can be read together.
    """

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = None
    ) -> None:
        self.table = VersionedTable(
            spark, path, record_schema("value", "target"), "target", "text", compression
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends every micro-batch exactly once."""
        return messages.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it is already committed."""
        self.table.once_per_batch(self.table.append)(messages, batch_id)

    def append(self, messages: DataFrame) -> None:
        """Append documents to their target indices."""
        self.table.append(messages)

    def replace(self, messages: DataFrame, indices: Collection[str] = ()) -> None:
        """Overwrite ``indices`` and every index the messages target, leaving other indices unchanged."""
        staged = self.stage(messages)
        self.table.commit(
            staged,
            self.table.manifest().folders_of([*indices, *map(partition_of, staged)]),
        )

    def stage(self, messages: DataFrame) -> list[str]:
        """Write rebalanced files, one for a small index and many for a large one, without committing."""
        return self.table.stage(
            messages.select("value", "target").hint("rebalance", "target")
        )

    def folders(self, prefix: str) -> list[str]:
        """List the active folders of the indices whose names start with ``prefix``."""
        return [
            folder
            for folder in self.table.manifest().folders
            if partition_of(folder).startswith(prefix)
        ]

    def family(self, prefix: str) -> list[str]:
        """List the active folders of the indices named exactly ``<prefix>-<day>`` or ``<prefix>-undated``."""
        index_pattern = re.compile(rf"{re.escape(prefix)}-(\d{{4}}-\d\d-\d\d|undated)")
        return [
            folder
            for folder in self.folders(prefix)
            if index_pattern.fullmatch(partition_of(folder))
        ]

    def counts(self, folders: Collection[str], count_column: str) -> DataFrame:
        """Count the documents in ``folders`` per ``index_name``, as ``count_column``."""
        return (
            self.table.read(folders)
            .groupBy("target")
            .count()
            .toDF("index_name", count_column)
        )

    def documents(self, prefix: str, schema: StructType) -> DataFrame:
        """Read current documents, with their ``index_name``, from the indices whose names start with ``prefix``."""
        return self.decode(self.folders(prefix), schema).withColumnRenamed(
            "target", "index_name"
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the quarantined inputs and their rejection reasons for the index family ``name``."""
        return self.decode(
            self.folders(quarantine_target(name)), QUARANTINE_RECORD
        ).drop("target")

    def decode(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Parse the documents in ``folders``, with their index name as ``target``."""
        read_schema = StructType([*schema, StructField("target", StringType())])
        return VersionedTable(
            self.table.spark, self.table.path, read_schema, "target", "json"
        ).read(folders)
