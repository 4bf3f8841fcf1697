"""The four ingestion jobs wired together on shared storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from hitloom.functions.clock import SITE_ZONE, AnyZone
from hitloom.jobs import ingest
from hitloom.operators.documents import (
    ACCESS_LOG_PREFIX,
    EVENTS_PREFIX,
    PAGE_VIEWS_PREFIX,
)
from hitloom.schemas import record_schema
from hitloom.sinks.folder import MessageFolder


class Deployment:
    """Raw lines feed the log indices and an event topic, which feeds the event and page-view indices.

    The jobs share only the topic, and each has its own checkpoint, so any of them can be
    restarted while the others run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: AnyZone = SITE_ZONE,
        server_zone: AnyZone | None = SITE_ZONE,
        every: str | None = None,
    ) -> None:
        self.topic = MessageFolder(spark, f"{root}/topic")
        self.indices = {
            prefix: MessageFolder(spark, f"{root}/indices/{prefix}")
            for prefix in (ACCESS_LOG_PREFIX, EVENTS_PREFIX, PAGE_VIEWS_PREFIX)
        }
        self._checkpoints = f"{root}/checkpoints"
        self._zone = zone
        self._server_zone = server_zone
        self._every = every

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start all four jobs on a stream of raw lines.

        Without a trigger interval, the topic's consumers start only after the backlog has been published.
        """
        producers = [
            self.start_access_log_index(lines),
            publisher := self.start_event_topic(lines),
        ]
        if self._every is None:
            publisher.awaitTermination()
        return [*producers, self.start_page_view_index(), self.start_event_index()]

    def start_access_log_index(self, lines: DataFrame) -> StreamingQuery:
        """Start the job from raw lines to the daily log indices."""
        zones = {"zone": self._zone, "server_zone": self._server_zone}
        return ingest.index_access_logs(
            lines, *self._places(ACCESS_LOG_PREFIX), **zones, every=self._every
        )

    def start_event_topic(self, lines: DataFrame) -> StreamingQuery:
        """Start the job from raw lines to the event topic."""
        return ingest.publish_events(
            lines, self.topic, f"{self._checkpoints}/topic", every=self._every
        )

    def start_event_index(self) -> StreamingQuery:
        """Start the job from the topic to the daily event indices."""
        return ingest.index_events(
            self._events(),
            *self._places(EVENTS_PREFIX),
            zone=self._zone,
            every=self._every,
        )

    def start_page_view_index(self) -> StreamingQuery:
        """Start the job from the topic to the daily page-view indices."""
        sink_and_checkpoint = self._places(PAGE_VIEWS_PREFIX)
        return ingest.index_page_views(
            self._events(), *sink_and_checkpoint, zone=self._zone, every=self._every
        )

    def summary(self) -> DataFrame:
        """Return the document count and time range per index, plus total views for page-view indices."""
        schema = record_schema("ts", "count", ts=LongType(), count=LongType())
        index_dfs = [
            sink.documents(f"{prefix}-", schema)
            for prefix, sink in self.indices.items()
        ]
        return (
            reduce(DataFrame.unionByName, index_dfs)
            .groupBy("index_name")
            .agg(
                F.count("*").alias("documents"),
                F.min("ts").alias("min_ts"),
                F.max("ts").alias("max_ts"),
                F.sum("count").alias("views"),
            )
        )

    def _events(self) -> DataFrame:
        return self.topic.stream(ingest.EVENT_TOPIC, "payload")

    def _places(self, prefix: str) -> tuple[MessageFolder, str]:
        return self.indices[prefix], f"{self._checkpoints}/{prefix}"
