"""Batch jobs over archived logs: file conversions and backfills.

They use the same parsing as the streaming jobs, but the input is bounded, so there is no late data
and no window stays open.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hitloom.functions.clock import MINUTE, SITE_ZONE, AnyZone, floor_to, parse_millis
from hitloom.operators import documents, parsing
from hitloom.operators.documents import (
    is_quarantined,
    message,
    route,
    route_or_quarantine,
)
from hitloom.operators.events import (
    is_view,
    count_views_per_minute,
    get_timestamped_events,
)
from hitloom.schemas import EVENT_FIELDS, LOG_FIELDS, record_schema
from hitloom.sinks.folder import MessageFolder
from hitloom.sinks.indices import IndexStore
from hitloom.sinks.search import BULK_REQUEST, bulk_requests, parse_bulk_requests
from hitloom.sinks.versioned import partition_of
from hitloom.sources.files import read_event_records, read_lines, read_log_records
from hitloom.workspace import materialize, persisted

LOGS = "logs"
EVENTS = "events"

_EXPORTED_EVENT_SCHEMA = record_schema(*EVENT_FIELDS, "log_ts", ts=LongType())


def structure_log_files(
    spark: SparkSession,
    source: str,
    destination: str,
    processing_ms: int | None = None,
    server_zone: AnyZone | None = SITE_ZONE,
) -> MessageFolder:
    """Convert raw log files to JSON Lines with the nine log fields, under the target ``logs``.

    An unmatched line becomes a placeholder record with timestamp ``processing_ms`` (default: the current time).
    """
    fallback_ms = (
        F.unix_millis(F.current_timestamp())
        if processing_ms is None
        else F.lit(processing_ms)
    )
    records = parsing.parse_lines(read_lines(spark, source), server_zone, fallback_ms)
    sink = MessageFolder(spark, destination)
    sink.write(
        route_or_quarantine(records, message(F.lit(LOGS), LOG_FIELDS), LOGS, "log")
    )
    return sink


def extract_event_files(
    spark: SparkSession, source: str, destination: str
) -> MessageFolder:
    """Convert structured logs to events, both in JSON Lines format, under the target ``events``.

    The input is machine-generated, so a malformed record indicates corruption and fails the job.
    """
    events = parsing.parse_requests(read_log_records(spark, source, strict=True))
    sink = MessageFolder(spark, destination)
    sink.write(
        route_or_quarantine(
            events, message(F.lit(EVENTS), EVENT_FIELDS), EVENTS, "payload"
        )
    )
    return sink


def count_event_files(
    spark: SparkSession, source: str, zone: AnyZone = SITE_ZONE
) -> DataFrame:
    """Count page views per minute, app and url in JSON Lines event files, skipping malformed lines."""
    counts = count_views_per_minute(read_event_records(spark, source, strict=False))
    return documents.to_page_view_documents(counts, zone=zone).drop("index_name")


def backfill_access_logs(
    lines: DataFrame,
    store: IndexStore,
    rejects: IndexStore,
    prefix: str = documents.ACCESS_LOG_PREFIX,
    server_zone: AnyZone | None = SITE_ZONE,
    zone: AnyZone = SITE_ZONE,
    days: Collection[date] | None = None,
) -> None:
    """Rebuild the log indices for ``days`` from raw lines, interpreting timestamps in ``server_zone``.

    ``zone`` sets the day boundaries. Without ``days``, the input is treated as the full archive and replaces all
    indices. ``rejects`` receives invalid lines and, under ``outside-<prefix>``, documents for other days; a rerun
    for the same days overwrites both.
    """
    messages = documents.to_access_messages(
        parsing.parse_lines(lines, server_zone), prefix, zone
    )
    _overwrite_daily_indices(
        materialize(messages, "backfill"), store, rejects, prefix, days
    )


def backfill_page_views(
    lines: DataFrame,
    store: IndexStore,
    rejects: IndexStore | None = None,
    prefix: str = documents.PAGE_VIEWS_PREFIX,
    zone: AnyZone = SITE_ZONE,
    days: Collection[date] | None = None,
) -> None:
    """Rebuild the page-view indices for ``days`` from raw lines, which must contain all views for those days.

    Other days are unaffected, even by out-of-range timestamps. Without ``days``, the input is treated as the full
    archive and replaces all indices. ``rejects`` (default: ``store``) receives every invalid line and, under
    ``outside-<prefix>``, the per-minute counts for other days; a rerun for the same days overwrites both.
    The lines are parsed once, and only the counts and the invalid records are cached.
    """
    events = parsing.parse_requests(parsing.parse_lines(lines))
    is_invalid = F.col("fault").isNotNull()
    views_and_errors = events.filter(is_invalid | is_view()).select(
        F.when(~is_invalid, floor_to(parse_millis("ts"), MINUTE)).alias("ts"),
        "app",
        "url",
        documents.quarantine_message(prefix, "log").alias("report"),
        F.when(is_invalid, F.spark_partition_id()).alias("origin"),
    )
    with persisted(
        views_and_errors.groupBy(*views_and_errors.columns).count()
    ) as counts:
        page_views = documents.to_page_view_documents(
            counts.filter("ts IS NOT NULL"), prefix, zone
        )
        errors = counts.filter("ts IS NULL").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        )
        messages = route(page_views, documents.page_view_message()).union(
            route(errors, F.col("report"))
        )
        _overwrite_daily_indices(messages, store, rejects or store, prefix, days)


def _overwrite_daily_indices(
    messages: DataFrame,
    store: IndexStore,
    rejects: IndexStore,
    prefix: str,
    days: Collection[date] | None,
) -> None:
    target = F.col("target")
    if days is None:
        daily_indices = set(map(partition_of, store.family(prefix)))
        run_label = "all"
        is_out_of_range = F.lit(False)
    else:
        daily_indices = {f"{prefix}-{day}" for day in days}
        run_label = f"{min(days)}-to-{max(days)}"
        is_out_of_range = ~target.isin(daily_indices)
    reject_indices = [
        f"{documents.quarantine_target(prefix)}-{run_label}",
        f"outside-{prefix}-{run_label}",
    ]
    routed = messages.withColumn(
        "target",
        F.when(is_quarantined(), reject_indices[0])
        .when(is_out_of_range, reject_indices[1])
        .otherwise(target),
    )
    if rejects is store:
        store.replace(routed, [*daily_indices, *reject_indices])
    else:
        rejects.replace(routed.filter(target.isin(reject_indices)), reject_indices)
        store.replace(routed.filter(~target.isin(reject_indices)), daily_indices)


def export_bulk_requests(
    events: DataFrame,
    path: str,
    prefix: str = documents.EVENTS_PREFIX,
    zone: AnyZone = SITE_ZONE,
) -> None:
    """Export stored events as bulk requests for daily indices, one JSON line with id and body per request.

    Each document uses its ``msg_id`` as its id, so requests are idempotent.
    """
    distinct_events = (
        get_timestamped_events(events).select("msg_id", *EVENT_FIELDS).distinct()
    )
    document = message(
        F.col("index_name"), _EXPORTED_EVENT_SCHEMA.names, F.col("msg_id")
    )
    bulk_requests(
        route(documents.to_event_documents(distinct_events, prefix, zone), document)
    ).write.json(path)


def read_bulk_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in a bulk export as a search cluster would receive them."""
    return parse_bulk_requests(
        spark.read.schema(BULK_REQUEST).json(path), _EXPORTED_EVENT_SCHEMA
    )
