"""Kafka sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class KafkaSink:
    """Publishes each message to its target topic with at-least-once delivery.

    ``client_options`` are Kafka producer settings; they may contain secrets and are excluded from
    the ``repr``.
    """

    servers: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka writer."""
        settings = {"bootstrap.servers": self.servers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes the stream."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.options())
        )

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.options()
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with no key so that no visitor or app can cause partition skew."""
    return messages.select(
        F.col("target").alias("topic"), F.col("value").cast("binary")
    )
