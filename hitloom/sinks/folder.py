"""Append-only JSON-lines storage with one folder per index or topic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from hitloom.operators.documents import quarantine_target
from hitloom.schemas import QUARANTINE_RECORD
from hitloom.sources.files import text_to_feed
from hitloom.sources.tables import file_stream


@dataclass(frozen=True)
class MessageFolder:
    """Stores a single job's messages under ``<path>/target=<name>/``.

    Streams use Spark's file sink, whose metadata log makes every micro-batch visible exactly once.
    Files are never rewritten; use an ``IndexStore`` for indices that need maintenance.
    """

    spark: SparkSession
    path: str

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to the folder."""
        writer = messages.select("value", "target").writeStream
        return writer.format("text").partitionBy("target").option("path", self.path)

    def write(self, messages: DataFrame) -> None:
        """Write a batch to the folder, which must not exist yet. ``_SUCCESS`` marks the write as complete."""
        messages.select("value", "target").write.partitionBy("target").text(self.path)

    def read(self, target: str, schema: StructType) -> DataFrame:
        """Read and decode the messages of one target."""
        return self._read(F.col("target") == target, schema).drop("target")

    def documents(self, prefix: str, schema: StructType) -> DataFrame:
        """Read documents, with their ``index_name``, from the indices whose names start with ``prefix``."""
        return self._read(F.col("target").startswith(prefix), schema).withColumnRenamed(
            "target", "index_name"
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the quarantined inputs and their rejection reasons for the index family or topic ``name``."""
        return self.read(quarantine_target(name), QUARANTINE_RECORD)

    def stream(
        self, topic: str, column: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the committed messages of one target as a feed for a downstream job."""
        # Without partition discovery the schema is the same whether or not the folder has files yet.
        lines = (
            file_stream(self.spark, files_per_batch)
            .option("recursiveFileLookup", True)
            .text(self.path)
        )
        parent_dir = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return text_to_feed(lines.filter(parent_dir == f"target={topic}"), column)

    def _read(self, predicate: Column, schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField("target", StringType())])
        return self.spark.read.schema(read_schema).json(self.path).filter(predicate)
