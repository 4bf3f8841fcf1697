"""Writers for folders, versioned tables, Kafka topics and search indices."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class MessageSink(Protocol):
    """A streaming sink for messages with ``target``, ``doc_id`` and ``value`` columns."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer; the caller sets the checkpoint location and trigger."""


class BatchSink(MessageSink, Protocol):
    """A sink that can also write a subset of each micro-batch directly."""

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write messages from micro-batch ``batch_id`` of the running stream."""
