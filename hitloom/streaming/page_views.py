"""Count page views per event-time minute and capture late-arriving views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.clock import MINUTE, SECOND, floor_to, format_interval
from hitloom.operators.events import is_view
from hitloom.operators.parsing import drop_rejected, parse_timed_messages
from hitloom.sinks.versioned import BatchId
from hitloom.streaming.live_view import AppendOnlyView
from hitloom.workspace import persisted

WATERMARK_DELAY = 5 * SECOND
IDLE_TIMEOUT = 10 * SECOND
MAX_AHEAD = MINUTE

# No window ends at or before the epoch, so this initial watermark finalizes nothing.
_NO_WATERMARK = 0


def finalized_minute_counts(
    events: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Count page views per minute (``ts``), ``app`` and ``url``, emitting once the watermark passes the window end.

    Timestamped events of every type advance the watermark. A filter on event type would be pushed down below
    the watermark, so non-view events are collapsed into one uncounted group per minute instead.
    """
    page_keys = [F.when(is_view(), F.col(name)).alias(name) for name in ("app", "url")]
    return (
        events.withColumn("event_time", F.timestamp_millis("ts"))
        .withWatermark("event_time", format_interval(delay))
        .groupBy(F.window("event_time", format_interval(MINUTE)), *page_keys)
        .agg(F.count_if(is_view()).alias("count"))
        .filter(F.col("count") > 0)
        .select(F.unix_millis("window.start").alias("ts"), "app", "url", "count")
    )


class LateViews(AppendOnlyView):
    """Page views from a stream of event messages that arrived after the watermark passed the end of their minute.

    Spark only reports how many late rows it drops. This view mirrors the watermark of ``finalized_minute_counts``,
    so it contains every view missing from those counts. It may contain more, because Spark still counts a view in
    the micro-batch that emits its window. ``delivery`` is the 1-based micro-batch number.
    """

    schema = "msg_id bigint, delivery int, app string, url string, ts bigint, watermark_ms bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delay: int = WATERMARK_DELAY,
        max_ahead: int | None = MAX_AHEAD,
    ) -> None:
        super().__init__(spark, path)
        self._delay = delay
        self._max_ahead = max_ahead

    def prepare(self, feed: DataFrame) -> DataFrame:
        return drop_rejected(parse_timed_messages(feed, self._max_ahead)).select(
            "msg_id", "evt", "app", "url", "ts"
        )

    def store(self, df: DataFrame, batch: BatchId) -> None:
        watermark = self.table.manifest().progress.get("watermark_ms", _NO_WATERMARK)
        audit_cols = {
            "delivery": F.lit(batch.number + 1),
            "watermark_ms": F.lit(watermark).cast("bigint"),
        }
        with persisted(df):
            max_ts = df.agg(F.max("ts")).first()[0] or _NO_WATERMARK
            late_df = df.filter(
                is_view() & (floor_to("ts", MINUTE) + MINUTE <= watermark)
            )
            super().store(
                late_df.withColumns(audit_cols),
                batch,
                {"watermark_ms": max(watermark, max_ts - self._delay)},
            )
