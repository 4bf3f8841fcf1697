"""Read Kafka topics as feeds. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Offsets are unique only within a partition, so the message ID encodes the partition in its low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaSource:
    """Connection and consumer settings for a Kafka topic.

    Offsets are stored in the job's checkpoint. ``group`` is the consumer group ID prefix, and
    ``starting_offsets`` applies only when there are no checkpointed offsets. A partition
    with more than ``messages_per_task`` new messages is split across several tasks.
    ``client_options`` are Kafka client settings such as ``security.protocol``; they may contain
    secrets and are excluded from ``repr``.
    """

    servers: str
    topic: str
    group: str | None = None
    starting_offsets: str = "earliest"
    messages_per_batch: int | None = None
    messages_per_task: int = 1_000_000
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Build the options for Spark's Kafka reader."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "groupIdPrefix": self.group,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.messages_per_batch,
            "maxRecordsPerPartition": self.messages_per_task,
            **{f"kafka.{name}": value for name, value in self.client_options.items()},
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession, column: str) -> DataFrame:
        """Read the topic as a stream, with each message's text in ``column``."""
        return records_to_feed(
            spark.readStream.format("kafka").options(**self.options()).load(), column
        )


def records_to_feed(records: DataFrame, column: str) -> DataFrame:
    """Map rows from Spark's Kafka source to the feed schema, with the UTF-8 value in ``column``."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("partition").alias("shard"),
        F.col("timestamp").alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias(column),
    )
