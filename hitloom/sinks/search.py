"""Search index sink using the bulk API shared by Elasticsearch and OpenSearch."""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hitloom.schemas import record_schema
from hitloom.sinks import bulk

BULK_REQUEST = record_schema("request_id", "body")

# Serialize the small bulk module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(bulk)


@dataclass(frozen=True)
class SearchSink:
    """Writes each message to its target index directly from the executors.

    Delivery is at least once. A message with a ``doc_id`` overwrites its earlier copy, so retried
    tasks and replayed micro-batches leave no duplicates.
    """

    client: bulk.BulkClient

    def write(self, messages: DataFrame) -> None:
        """Index a batch; the job fails if the cluster rejects a document."""
        sent_counts = _entries(messages).mapInArrow(
            self.client.send_batches, "documents bigint"
        )
        sent_counts.write.format("noop").mode("append").save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that indexes each micro-batch synchronously."""
        return messages.writeStream.foreachBatch(self.write_batch)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Index a micro-batch."""
        self.write(messages)


def bulk_requests(
    messages: DataFrame,
    max_documents: int = bulk.MAX_DOCUMENTS,
    max_bytes: int = bulk.MAX_BYTES,
) -> DataFrame:
    """Pack each partition's messages into rows of ``request_id`` and ``body``, ready to POST."""
    pack = partial(bulk.pack_batches, max_documents=max_documents, max_bytes=max_bytes)
    return _entries(messages).mapInArrow(pack, BULK_REQUEST)


def parse_bulk_requests(requests: DataFrame, schema: StructType) -> DataFrame:
    """Parse bulk requests into documents, each with its ``doc_id``, ``index_name`` and ``request_id``."""
    line_pairs = F.regexp_extract_all("body", F.lit(r"[^\n]++\n[^\n]++"), 0)
    entries = requests.select("request_id", F.explode(line_pairs).alias("entry"))
    action = F.from_json(
        F.substring_index("entry", "\n", 1), "index struct<_index: string, _id: string>"
    )
    document = F.from_json(F.substring_index("entry", "\n", -1), schema)
    return entries.select(
        "request_id", action.alias("action"), document.alias("document")
    ).select(
        F.col("action.index._id").alias("doc_id"),
        F.col("action.index._index").alias("index_name"),
        "request_id",
        "document.*",
    )


def _entries(messages: DataFrame) -> DataFrame:
    """Serialize each message as a bulk entry: an action line followed by a document line."""
    action_metadata = F.struct(
        F.col("target").alias("_index"), F.col("doc_id").alias("_id")
    )
    action = F.to_json(
        F.struct(action_metadata.alias("index")), {"ignoreNullFields": "true"}
    )
    return messages.select(
        F.concat(action, F.lit("\n"), "value", F.lit("\n"))
        .cast("binary")
        .alias("entry")
    )
