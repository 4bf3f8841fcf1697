"""Base classes for materialized views maintained by a streaming query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitloom.functions.clock import SITE_ZONE
from hitloom.sinks.keyed import KeyedTable
from hitloom.sinks.versioned import BatchId, VersionedTable
from hitloom.streaming import runner


class LiveView(ABC):
    """A materialized view that owns an output directory and can be read whether or not its query is running."""

    @abstractmethod
    def start(
        self, feed: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without the trigger interval ``every``, process the available data and stop."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows committed so far."""


class TableView(LiveView):
    """A view that commits each micro-batch to a versioned table exactly once, even on replay."""

    def __init__(self, table: VersionedTable) -> None:
        self.table = table

    def start(
        self, feed: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        writer = (
            self.prepare(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.once_per_batch(self.store))
        )
        return runner.start(
            feed.sparkSession, writer, checkpoint, every, emits_on_watermark=False
        )

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Build the streaming transformation, which runs in update mode."""

    @abstractmethod
    def store(self, df: DataFrame, batch: BatchId) -> None:
        """Commit one micro-batch of prepared rows."""


class AppendOnlyView(TableView):
    """A view of immutable rows with the given ``schema``, partitioned by the day of ``ts``.

    Small appends are compacted as they accumulate, so a partition never has more than ``max_layers`` directories.
    """

    schema: str
    max_layers = 8

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(VersionedTable(spark, path, f"{self.schema}, day date", "day"))

    def new_rows(self, updates: DataFrame) -> DataFrame:
        """Return the rows to append for a prepared micro-batch."""
        return updates

    def store(
        self, df: DataFrame, batch: BatchId, progress: dict | None = None
    ) -> None:
        output_df = self.new_rows(df).withColumn(
            "day", SITE_ZONE.day(F.col("ts").cast("bigint"))
        )
        KeyedTable(self.table, max_layers=self.max_layers).upsert(
            output_df, batch, progress
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")
