"""Convert rows to documents for daily indices and route them to their targets as JSON.

All sinks accept the same *message* schema: ``target`` (an index or topic name), ``doc_id`` and
``value`` (the JSON text). A job's quarantine is just another target, so valid and invalid rows are
parsed in one pass and committed together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import SECOND, SITE_ZONE, AnyZone, floor_to, is_millis
from hitloom.functions.json_objects import to_json_document
from hitloom.operators.parsing import is_rejected
from hitloom.schemas import ACCESS_DOCUMENT, PAGE_VIEW_DOCUMENT

ACCESS_LOG_PREFIX = "access-log"
EVENTS_PREFIX = "events"
PAGE_VIEWS_PREFIX = "page-views"


def daily_index_name(
    prefix: str, millis: Column | str, zone: AnyZone = SITE_ZONE
) -> Column:
    """Return ``<prefix>-yyyy-MM-dd`` for a timestamp's local date, or ``<prefix>-undated`` if it is null."""
    return F.concat(
        F.lit(f"{prefix}-"),
        F.coalesce(zone.day(millis).cast("string"), F.lit("undated")),
    )


def quarantine_target(name: str) -> str:
    """Return the quarantine target for the index prefix or topic ``name``."""
    return f"quarantine-{name}"


def is_quarantined() -> Column:
    """Return whether a message is routed to a quarantine target."""
    return F.col("target").startswith(quarantine_target(""))


def to_access_documents(
    records: DataFrame, prefix: str = ACCESS_LOG_PREFIX, zone: AnyZone = SITE_ZONE
) -> DataFrame:
    """Move the epoch timestamp to ``ts``, format ``time_local`` as local time, and add ``index_name``."""
    return records.withColumns(
        {
            "time_local": zone.wall_clock(floor_to("time_local", SECOND)),
            "ts": F.col("time_local"),
            "index_name": daily_index_name(prefix, "time_local", zone),
        }
    )


def to_stored_access_documents(
    records: DataFrame, prefix: str = ACCESS_LOG_PREFIX, zone: AnyZone = SITE_ZONE
) -> DataFrame:
    """Convert stored records to documents. Invalid timestamps are kept in ``ts`` and use the undated index."""
    validated = records.withColumns(
        {"_given": F.col("time_local"), "time_local": valid_record_time()}
    )
    return (
        to_access_documents(validated, prefix, zone)
        .withColumn("ts", F.col("_given"))
        .drop("_given")
    )


def valid_record_time() -> Column:
    """Return a stored record's ``time_local``, or null if it is not a valid epoch-millisecond timestamp."""
    return F.when(is_millis("time_local"), F.col("time_local"))


def to_event_documents(
    events: DataFrame, prefix: str = EVENTS_PREFIX, zone: AnyZone = SITE_ZONE
) -> DataFrame:
    """Add ``log_ts`` (the event timestamp formatted as local time) and ``index_name``."""
    return events.withColumns(
        {
            "log_ts": zone.wall_clock(floor_to("ts", SECOND)),
            "index_name": daily_index_name(prefix, "ts", zone),
        }
    )


def to_page_view_documents(
    counts: DataFrame, prefix: str = PAGE_VIEWS_PREFIX, zone: AnyZone = SITE_ZONE
) -> DataFrame:
    """Convert per-minute counts to documents with ``wStart`` (the window start in local time) and ``index_name``."""
    docs = counts.withColumns(
        {
            "wStart": zone.wall_clock("ts"),
            "index_name": daily_index_name(prefix, "ts", zone),
        }
    )
    return docs.select(*PAGE_VIEW_DOCUMENT.names, "index_name")


def message(
    target: Column, fields: Sequence[Column | str], doc_id: Column | None = None
) -> Column:
    """Build a message for ``target`` from a row's ``fields``. Sinks that support ids deduplicate on ``doc_id``."""
    doc_id = F.lit(None) if doc_id is None else doc_id
    return F.struct(
        target.alias("target"),
        doc_id.cast("string").alias("doc_id"),
        to_json_document(*fields).alias("value"),
    )


def page_view_message() -> Column:
    """Build a message from a page-view document, keyed by a hash of its minute, app and URL."""
    doc_id = F.sha2(to_json_document("ts", "app", "url"), 256)
    return message(F.col("index_name"), PAGE_VIEW_DOCUMENT.names, doc_id)


def quarantine_message(name: str, text_col: str) -> Column:
    """Build a quarantine message from a row's ``text_col`` and fault; null if the row has no fault."""
    fields = ["msg_id", F.col(text_col).alias("text"), F.col("fault").alias("reason")]
    return F.when(
        F.col("fault").isNotNull(),
        message(F.lit(quarantine_target(name)), fields, F.col("msg_id")),
    )


def route(df: DataFrame, *messages: Column) -> DataFrame:
    """Explode each row into its non-null ``messages``."""
    exploded = df.select(F.explode(F.array(*messages)).alias("message"))
    return exploded.filter(F.col("message").isNotNull()).select("message.*")


def route_or_quarantine(
    parsed: DataFrame, output_message: Column, name: str, text_col: str
) -> DataFrame:
    """Emit ``output_message`` for each non-rejected row and a quarantine message for each row with a fault."""
    return route(
        parsed,
        F.when(~is_rejected(), output_message),
        quarantine_message(name, text_col),
    )


def to_access_messages(
    parsed_lines: DataFrame, prefix: str, zone: AnyZone
) -> DataFrame:
    """Convert parsed log lines to daily-index messages, with a quarantine message for each line with a fault."""
    document = message(F.col("index_name"), ACCESS_DOCUMENT.names, F.col("msg_id"))
    return route_or_quarantine(
        to_access_documents(parsed_lines, prefix, zone), document, prefix, "log"
    )
