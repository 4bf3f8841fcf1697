"""Visitor-level live views over a stream of tracked events: deduplication, sessions and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitloom.functions.clock import HOUR, format_interval, parse_millis
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import is_click, is_view, get_visitor_events
from hitloom.operators.sessions import SESSION_GAP, VISITOR
from hitloom.schemas import EVENT_FIELDS
from hitloom.sinks.keyed import KeyedTable
from hitloom.sinks.versioned import BatchId, VersionedTable
from hitloom.streaming import runner
from hitloom.streaming.live_view import AppendOnlyView, LiveView, TableView
from hitloom.streaming.timeliness import (
    CLOCK_TOLERANCE,
    count_arrivals,
    max_out_of_orderness,
    filter_and_watermark,
)


class DeduplicatedEvents(AppendOnlyView):
    """Deduplicated events with a visitor ID, each appended in the micro-batch where it first occurs.

    An event's state is evicted once its event time is too old for a duplicate to arrive within ``tolerance``.
    """

    schema = ", ".join(f"{name} string" for name in EVENT_FIELDS)

    def __init__(
        self, spark: SparkSession, path: str, tolerance: int = CLOCK_TOLERANCE
    ) -> None:
        super().__init__(spark, path)
        self._tolerance = tolerance

    def prepare(self, feed: DataFrame) -> DataFrame:
        events = feed.filter(all_non_empty("uid")).withColumn(
            "millis", parse_millis("ts")
        )
        return count_arrivals(
            filter_and_watermark(events, "millis", self._tolerance),
            "event_time",
            *EVENT_FIELDS,
        ).filter("is_new")


class ClosedSessions(LiveView):
    """Visitor sessions, each appended once the stream's maximum event time is ``close_delay`` past its last event.

    Open sessions are kept in checkpointed state, where a late event can still merge two of them.
    """

    schema = "app string, uid string, start_ms bigint, end_ms bigint, events bigint, views bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: int = SESSION_GAP,
        close_delay: int = 3 * HOUR,
        tolerance: int = CLOCK_TOLERANCE,
    ) -> None:
        # Spark merges adjacent session windows, but inactivity of exactly ``gap`` must start a new session.
        self._reach = gap - 1
        self._delay = close_delay - self._reach
        if self._delay < max_out_of_orderness(tolerance):
            raise ValueError(
                "sessions would be published while delayed events can still extend them"
            )
        self._spark = spark
        self._path = path
        self._tolerance = tolerance

    def start(
        self, feed: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        events = filter_and_watermark(
            get_visitor_events(feed), "ts", self._tolerance, self._delay
        )
        sessions = events.groupBy(
            *VISITOR, F.session_window("event_time", format_interval(self._reach))
        ).agg(
            F.min("ts").alias("start_ms"),
            F.max("ts").alias("end_ms"),
            F.count("*").alias("events"),
            F.count_if(is_view()).alias("views"),
        )
        writer = (
            sessions.drop("session_window")
            .writeStream.format("parquet")
            .option("path", self._path)
        )
        return runner.start(feed.sparkSession, writer, checkpoint, every)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self._path)


class VisitorProfiles(TableView):
    """One profile per app and visitor, updated no matter how late events arrive.

    Partial profiles can be merged in any order, so the table is the only state. Each
    micro-batch upserts only the profiles it changes. ``buckets`` is the number of hash partitions, which
    determines the profiles that are rewritten together, and must not change for the life of the table.
    """

    schema = (
        "app string, uid string, first_ms bigint, last_ms bigint, views bigint, click_count bigint, "
        "last_view struct<ts: bigint, msg_id: bigint, url: string>, bucket int"
    )

    def __init__(
        self, spark: SparkSession, path: str, max_layers: int = 16, buckets: int = 8
    ) -> None:
        super().__init__(VersionedTable(spark, path, self.schema, "bucket"))
        self._buckets = buckets
        self._profiles = KeyedTable(self.table, self._merge, max_layers, VISITOR)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return get_visitor_events(feed).select(
            *VISITOR,
            F.col("ts").alias("first_ms"),
            F.col("ts").alias("last_ms"),
            F.when(is_view(), 1).otherwise(0).alias("views"),
            F.when(is_click(), 1).otherwise(0).alias("click_count"),
            F.when(
                is_view() & all_non_empty("url"), F.struct("ts", "msg_id", "url")
            ).alias("last_view"),
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self._profiles.upsert(self._merge(df), batch)

    def read(self) -> DataFrame:
        return (
            self._profiles.read()
            .withColumn("last_url", F.col("last_view.url"))
            .drop("last_view", "bucket")
        )

    def _merge(self, profiles: DataFrame) -> DataFrame:
        merged = profiles.groupBy(*VISITOR).agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("views").alias("views"),
            F.sum("click_count").alias("click_count"),
            F.max("last_view").alias("last_view"),
        )
        return merged.withColumn(
            "bucket", F.pmod(F.xxhash64(*VISITOR), F.lit(self._buckets)).cast("int")
        )
