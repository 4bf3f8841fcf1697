"""Streaming jobs that ingest web traffic from raw log lines into search indices.

    raw lines -+- index_access_logs -----------------------------------> access-log-<day>
               +- publish_events --> event topic -+- index_events -----> events-<day>
                                                  +- index_page_views -> page-views-<day>
    structured logs - index_logged_events -----------------------------> event-log

Each takes a streaming source (see ``hitloom.sources``), a sink (see ``hitloom.sinks``) and a
checkpoint location, and returns the started query. ``every`` is the micro-batch trigger
interval; without it a job processes its backlog and stops. Invalid records are written, with their
raw text and rejection reason, to the sink's ``quarantine-<name>`` target, which a ``SplitSink``
stores separately; a ``strict`` job fails on them instead. A ``lenient`` job accepts common variations
of the log format. Day boundaries and wall-clock times use the time zone ``zone``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitloom.functions.clock import SITE_ZONE, AnyZone
from hitloom.operators import documents, parsing
from hitloom.operators.documents import (
    message,
    quarantine_message,
    route,
    route_or_quarantine,
)
from hitloom.schemas import EVENT_DOCUMENT, EVENT_FIELDS, LOGGED_EVENT_DOCUMENT
from hitloom.sinks import MessageSink
from hitloom.streaming.page_views import WATERMARK_DELAY, finalized_minute_counts
from hitloom.streaming.runner import with_shared_shuffle, start

EVENT_TOPIC = "events"
EVENT_LOG_INDEX = "event-log"


def index_access_logs(
    lines: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    prefix: str = documents.ACCESS_LOG_PREFIX,
    *,
    zone: AnyZone = SITE_ZONE,
    server_zone: AnyZone | None = SITE_ZONE,
    lenient: bool = False,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Index every raw ``log`` line as a structured document, by day.

    Timestamps are parsed in ``server_zone``, or with their logged offset if that is ``None``. An unmatched line
    is quarantined, and also indexed as a placeholder at its arrival time so that hit counts stay complete.
    """
    records = _validate_if_strict(
        parsing.parse_lines(lines, server_zone, lenient=lenient), "log", strict
    )
    return _start_sink_query(
        documents.to_access_messages(records, prefix, zone), sink, checkpoint, every
    )


def publish_events(
    lines: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    topic: str = EVENT_TOPIC,
    *,
    lenient: bool = False,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the tracking event of every raw ``log`` line; a line without one produces an empty event."""
    events = _validate_if_strict(
        parsing.parse_requests(parsing.parse_lines(lines, lenient=lenient)),
        "log",
        strict,
    )
    messages = route_or_quarantine(
        events, message(F.lit(topic), EVENT_FIELDS), topic, "log"
    )
    return _start_sink_query(messages, sink, checkpoint, every)


def index_events(
    event_messages: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    prefix: str = documents.EVENTS_PREFIX,
    *,
    zone: AnyZone = SITE_ZONE,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Write every JSON ``payload`` that is a timestamped event to a daily index, by client event time."""
    events = _validate_if_strict(
        _decode_timestamped_events(event_messages), "payload", strict
    )
    document = message(F.col("index_name"), EVENT_DOCUMENT.names, F.col("msg_id"))
    messages = route_or_quarantine(
        documents.to_event_documents(events, prefix, zone), document, prefix, "payload"
    )
    return _start_sink_query(messages, sink, checkpoint, every)


def index_page_views(
    event_messages: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    prefix: str = documents.PAGE_VIEWS_PREFIX,
    *,
    zone: AnyZone = SITE_ZONE,
    delay: int = WATERMARK_DELAY,
    max_ahead: int | None = None,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Count page views per minute, app and url, and index each window once it has closed.

    The watermark lags the maximum event time across shards by ``delay``, so an idle shard never stalls
    it. A single client clock that runs ahead would close windows early and drop their views;
    ``max_ahead`` quarantines events whose timestamp exceeds their arrival time by more than that.
    """
    events = _validate_if_strict(
        _decode_timestamped_events(event_messages, max_ahead), "payload", strict
    )
    quarantine_report = quarantine_message(prefix, "payload").alias("report")
    # msg_id is included only to distribute otherwise identical rows across tasks.
    decoded = with_shared_shuffle(
        events.select("msg_id", "evt", "app", "url", "ts", quarantine_report)
    )
    counts = finalized_minute_counts(decoded.filter("report IS NULL"), delay)
    count_messages = route(
        documents.to_page_view_documents(counts, prefix, zone),
        documents.page_view_message(),
    )
    return _start_sink_query(
        count_messages.union(route(decoded, F.col("report"))), sink, checkpoint, every
    )


def index_logged_events(
    log_messages: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    index: str = EVENT_LOG_INDEX,
    *,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Index the tracking event of every JSON ``payload`` that is a structured log, in one fixed index."""
    events = _validate_if_strict(
        parsing.parse_requests(parsing.parse_log_messages(log_messages)),
        "payload",
        strict,
    )
    document = message(F.lit(index), LOGGED_EVENT_DOCUMENT.names, F.col("msg_id"))
    return _start_sink_query(
        route_or_quarantine(events, document, index, "payload"), sink, checkpoint, every
    )


def _decode_timestamped_events(
    event_messages: DataFrame, max_ahead: int | None = None
) -> DataFrame:
    """Decode events and drop those without a timestamp, which represent non-beacon requests."""
    events = parsing.parse_timed_messages(event_messages, max_ahead)
    return events.filter(~F.col("fault").eqNullSafe(parsing.NO_TS))


def _validate_if_strict(parsed: DataFrame, text_col: str, strict: bool) -> DataFrame:
    return parsing.fail_on_rejects(parsed, text_col) if strict else parsed


def _start_sink_query(
    messages: DataFrame, sink: MessageSink, checkpoint: str, every: str | None
) -> StreamingQuery:
    return start(messages.sparkSession, sink.stream_writer(messages), checkpoint, every)
