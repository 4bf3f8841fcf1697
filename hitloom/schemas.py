"""Schemas of the records passed between jobs. Schemas are declared, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LOG_FIELDS = (
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "http_x_forwarded_for",
)
EVENT_FIELDS = ("evt", "app", "uid", "ts", "url", "action")

PAGE_VIEW = "pv"
CLICK = "cli"


def record_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns, which are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def feed_schema(*names: str, **types: DataType) -> StructType:
    """Build a record schema prefixed with the broker metadata columns: message ID, shard and arrival time."""
    envelope = {
        "msg_id": LongType(),
        "shard": IntegerType(),
        "received_at": TimestampType(),
    }
    return record_schema(*envelope, *names, **envelope, **types)


ACCESS_LOG = record_schema(*LOG_FIELDS, time_local=LongType())
EVENT = record_schema(*EVENT_FIELDS)

ACCESS_DOCUMENT = record_schema(
    "msg_id",
    *LOG_FIELDS,
    "ts",
    msg_id=LongType(),
    time_local=TimestampNTZType(),
    ts=LongType()
)
EVENT_DOCUMENT = record_schema(
    "msg_id",
    *EVENT_FIELDS,
    "log_ts",
    msg_id=LongType(),
    ts=LongType(),
    log_ts=TimestampNTZType()
)
LOGGED_EVENT_DOCUMENT = record_schema("msg_id", *EVENT_FIELDS, msg_id=LongType())
PAGE_VIEW_DOCUMENT = record_schema(
    "wStart",
    "app",
    "url",
    "count",
    "ts",
    wStart=TimestampNTZType(),
    count=LongType(),
    ts=LongType(),
)
QUARANTINE_RECORD = record_schema("msg_id", "text", "reason", msg_id=LongType())

TABLES = {
    "access_lines": feed_schema("log"),
    "event_messages": feed_schema("payload"),
    "parsed_log_messages": feed_schema("payload"),
    "tracked_events": feed_schema(*EVENT_FIELDS),
    "access_records": feed_schema(*LOG_FIELDS, time_local=LongType()),
    "robot_labels": record_schema(
        "client_addr",
        "is_robot",
        "held_out",
        is_robot=BooleanType(),
        held_out=BooleanType(),
    ),
    "incident_labels": record_schema(
        "label_id",
        "minute_ms",
        "kind",
        "held_out",
        label_id=LongType(),
        minute_ms=LongType(),
        held_out=BooleanType(),
    ),
}
