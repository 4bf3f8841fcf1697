"""Live dashboard tables, upserted as late data arrives.

Input feeds must be in arrival order. Window state is evicted once it can no longer change.
The tables are partitioned by day, so a micro-batch rewrites only the affected partitions.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import (
    HOUR,
    MINUTE,
    SITE_ZONE,
    Zone,
    floor_to,
    format_interval,
    is_near_arrival,
)
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import (
    is_click,
    get_timestamped_events,
    get_timestamped_views,
    get_visitor_events,
)
from hitloom.operators.parsing import parse_lines
from hitloom.operators.ranking import top_n_per_group
from hitloom.sinks.keyed import KeyedTable
from hitloom.sinks.versioned import BatchId, VersionedTable
from hitloom.streaming.live_view import TableView
from hitloom.streaming.timeliness import (
    CLOCK_TOLERANCE,
    max_out_of_orderness,
    filter_and_watermark,
)


class Dashboard(TableView):
    """A windowed streaming aggregate whose changes are upserted into a stored table.

    Rows whose event time differs from their arrival time by more than ``tolerance`` are dropped.
    """

    schema: str
    time_column: str
    keys: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: int = CLOCK_TOLERANCE,
        zone: Zone = SITE_ZONE,
    ) -> None:
        super().__init__(VersionedTable(spark, path, f"{self.schema}, day date", "day"))
        self.tolerance = tolerance
        self.zone = zone
        self._keyed = KeyedTable(
            self.table, lambda df: self._dated(self.merge(df)), keys=self.keys
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        self._keyed.upsert(self._dated(self.changes(df)), batch)

    def read(self) -> DataFrame:
        return self._keyed.read().drop("day")

    def changes(self, updates: DataFrame) -> DataFrame:
        """Convert the groups updated by a micro-batch into table rows, one per key."""
        return updates

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge the existing and changed rows in ``df`` into the new table rows."""

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", self.zone.day(self.time_column))


class ClickCounts(Dashboard):
    """Click counts per minute, app and action, from a stream of events."""

    schema = "minute_ms bigint, app string, action string, click_count bigint"
    time_column = "minute_ms"
    keys = ("minute_ms", "app", "action")

    def prepare(self, feed: DataFrame) -> DataFrame:
        clicks = filter_and_watermark(
            get_timestamped_events(feed.filter(is_click())), "ts", self.tolerance
        )
        counts = clicks.groupBy(
            F.window("event_time", format_interval(MINUTE)), "app", "action"
        ).count()
        return counts.withColumns(
            {"minute_ms": F.unix_millis("window.start"), "click_count": F.col("count")}
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("minute_ms", "app", "action").agg(
            F.max("click_count").alias("click_count")
        )


class RecentVisitors(Dashboard):
    """Exact distinct visitor and event counts per app, in five-minute windows that slide every minute.

    The query never keeps a set of visitors in state. Each visitor has one small state row per block of five
    windows, recording when they were first seen in each, so an event updates at most two blocks. A row with
    an empty ``uid`` holds the block's event counts. Only updated rows are exploded into windows.
    """

    schema = "app string, end_ms bigint, visitors bigint, events bigint"
    time_column = "end_ms"
    keys = ("app", "end_ms")
    span = 5 * MINUTE

    def prepare(self, feed: DataFrame) -> DataFrame:
        events = get_visitor_events(feed).filter(is_near_arrival("ts", self.tolerance))
        first_end = floor_to("ts", MINUTE) + MINUTE
        last_end = floor_to("ts", MINUTE) + self.span
        blocks = F.sequence(
            floor_to(first_end, self.span),
            floor_to(last_end, self.span),
            F.lit(self.span),
        )

        def aggregate_window(offset_ms: int) -> Column:
            in_window = (F.col("block_ms") + offset_ms).between(first_end, last_end)
            first_seen = F.min(F.when(in_window, F.col("seen")))
            return F.struct(
                first_seen.alias("since"), F.count_if(in_window).alias("count")
            )

        return (
            events.withColumn("block_ms", F.explode(blocks))
            .withColumn("uid", F.explode(F.array("uid", F.lit(""))))
            # current_timestamp() is constant within a micro-batch, even on replay.
            .withColumns(
                {"block": F.timestamp_millis("block_ms"), "seen": F.current_timestamp()}
            )
            .withWatermark(
                "block",
                format_interval(max_out_of_orderness(self.tolerance) + 2 * self.span),
            )
            .groupBy("block", "app", "uid")
            .agg(
                F.max("seen").alias("now"),
                F.array(*map(aggregate_window, range(0, self.span, MINUTE))).alias(
                    "windows"
                ),
            )
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        is_visitor = F.col("uid") != ""
        windows = updates.select(
            "*", F.posexplode("windows").alias("minute", "window")
        ).filter("window.count > 0")
        return windows.groupBy(
            "app", (F.unix_millis("block") + F.col("minute") * MINUTE).alias("end_ms")
        ).agg(
            F.count_if(is_visitor & (F.col("window.since") == F.col("now"))).alias(
                "visitors"
            ),
            F.max(F.when(~is_visitor, F.col("window.count"))).alias("events"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("app", "end_ms").agg(
            F.sum("visitors").alias("visitors"), F.max("events").alias("events")
        )


class TopPages(Dashboard):
    """Each app's five most viewed pages per clock hour, with exact counts.

    Counts only increase, so the new top pages are always among the previous top pages and the pages
    updated in this micro-batch. The counts of all other pages stay in the state store.
    """

    schema = "app string, hour_ms bigint, position int, url string, views bigint"
    time_column = "hour_ms"
    keys = ("app", "hour_ms")
    size = 5

    def prepare(self, feed: DataFrame) -> DataFrame:
        views = filter_and_watermark(
            get_timestamped_views(feed.filter(all_non_empty("app", "url"))),
            "ts",
            self.tolerance,
        )
        hour_window = F.window(
            "event_time",
            format_interval(HOUR),
            startTime=format_interval(-self.zone.offset % HOUR),
        )
        counts = views.groupBy(hour_window, "app", "url").count()
        return counts.withColumns(
            {"hour_ms": F.unix_millis("window.start"), "views": F.col("count")}
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        return top_n_per_group(
            updates, ["app", "hour_ms"], [F.desc("views"), "url"], self.size
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return self.changes(
            df.groupBy("app", "hour_ms", "url").agg(F.max("views").alias("views"))
        )


class ErrorAlerts(Dashboard):
    """Alerts for five-minute tumbling windows with a high server error rate, from raw log lines.

    Windows below the threshold are stored too, with ``alert`` set to false: late lines can trigger
    an alert, and can also lower the error rate enough to clear one.
    """

    schema = "start_ms bigint, requests bigint, errors bigint, alert boolean"
    time_column = "start_ms"
    keys = ("start_ms",)
    span = 5 * MINUTE
    min_errors = 2
    min_error_percent = 10

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return super().read().filter("alert").drop("alert")

    def prepare(self, feed: DataFrame) -> DataFrame:
        lines = filter_and_watermark(
            parse_lines(feed, self.zone).filter(F.col("fault").isNull()),
            "time_local",
            self.tolerance,
        )
        counts = lines.groupBy(F.window("event_time", format_interval(self.span))).agg(
            F.count("*").alias("requests"),
            F.count_if(http.is_server_error()).alias("errors"),
        )
        return counts.select(
            F.unix_millis("window.start").alias("start_ms"), "requests", "errors"
        )

    def changes(self, updates: DataFrame) -> DataFrame:
        errors = F.col("errors")
        is_high_error_rate = errors * 100 >= F.col("requests") * self.min_error_percent
        return updates.withColumn(
            "alert", (errors >= self.min_errors) & is_high_error_rate
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy("start_ms").agg(
            F.max("requests").alias("requests"), F.max("errors").alias("errors")
        )
        return self.changes(latest)
