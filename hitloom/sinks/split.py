"""Route a job's results and rejected records to separate sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hitloom.operators.documents import is_quarantined
from hitloom.sinks import BatchSink
from hitloom.workspace import persisted


@dataclass(frozen=True)
class SplitSink:
    """Routes quarantined messages to ``rejects`` and all others to ``results``, in one pass over the input.

    Each sink keeps its own delivery guarantee: after a crash between the two writes, replaying the
    micro-batch completes the missing write.
    """

    results: BatchSink
    rejects: BatchSink

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that splits every micro-batch between the two sinks."""
        return messages.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results and quarantined messages to their respective sinks."""
        with persisted(messages):
            self.results.write_batch(messages.filter(~is_quarantined()), batch_id)
            self.rejects.write_batch(messages.filter(is_quarantined()), batch_id)
