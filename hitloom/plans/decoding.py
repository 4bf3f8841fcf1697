"""Structured views of the raw feeds, and profiles of what producers actually send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions import http, json_objects, log_line
from hitloom.functions.clock import SITE_ZONE, Zone, arrival_millis
from hitloom.functions.sql import register_functions
from hitloom.operators import parsing
from hitloom.operators.events import is_view
from hitloom.operators.ranking import most_frequent
from hitloom.schemas import EVENT_FIELDS, LOG_FIELDS

# Lines without an event are removed after grouping, as a WHERE clause would parse every line twice.
BEACON_REPORT = """
    WITH lines AS (SELECT parse_access_log(log, to_millis(received_at)) AS line FROM {lines}),
         events AS (SELECT line.status, line.time_local, parse_beacon(line.request) AS beacon FROM lines)
    SELECT beacon.app, beacon.evt, status,
           count_if(beacon.evt <> '') AS beacons,
           count(DISTINCT nullif(beacon.uid, '')) AS visitors,
           min(time_local) AS first_ms,
           max(time_local) AS last_ms
    FROM events
    GROUP BY beacon.app, beacon.evt, status
    HAVING beacons > 0
"""


def structured_lines(
    lines: DataFrame, server_zone: Zone | None = SITE_ZONE
) -> DataFrame:
    """The nine log fields of every raw line that isn't rejected; unmatched lines are placeholders."""
    return parsing.drop_rejected(parsing.parse_lines(lines, server_zone)).select(
        "msg_id", *LOG_FIELDS
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every raw line that can't be structured or turned into an event, with the first reason."""
    parsed = parsing.parse_requests(parsing.parse_lines(lines))
    return parsed.filter(F.col("fault").isNotNull()).select(
        "msg_id", "log", F.col("fault").alias("reason")
    )


def recover_unmatched_lines(
    lines: DataFrame, server_zone: Zone | None = SITE_ZONE
) -> DataFrame:
    """The real hits among the unmatched lines: the nine fields of those that a lenient reading accepts."""
    unmatched = (
        parsing.parse_lines(lines)
        .filter(F.col("fault") == log_line.NO_MATCH)
        .select(*lines.columns)
    )
    reread = parsing.parse_lines(unmatched, server_zone, lenient=True)
    return reread.filter(F.col("fault").isNull()).select("msg_id", *LOG_FIELDS)


def audit_timezone_offsets(lines: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Each line's instant by its printed offset (``ts``) beside its clock read in ``zone``.

    ``wrong_day`` marks the lines that land in another daily index when offsets are ignored.
    """
    parsed = parsing.parse_lines(lines, zone).filter(F.col("fault").isNull())
    return parsed.select(
        "msg_id",
        "utc_offset",
        F.col("printed_ms").alias("ts"),
        F.col("time_local").alias("assumed_ts"),
        (zone.day("printed_ms") != zone.day("time_local")).alias("wrong_day"),
    )


def beacons(records: DataFrame) -> DataFrame:
    """The six tracking fields in the request of every log record that isn't rejected."""
    return parsing.drop_rejected(parsing.parse_requests(records)).select(
        "msg_id", *EVENT_FIELDS
    )


def query_parameters(records: DataFrame) -> DataFrame:
    """How often each path is sent each query parameter, and with which values."""
    values = (
        parsing.explode_parameters(records)
        .groupBy(http.path().alias("path"), "param", "value")
        .count()
    )
    return values.groupBy("path", "param").agg(
        F.sum("count").alias("requests"),
        F.sum(F.when(F.col("value") == "", F.col("count")).otherwise(0)).alias(
            "empty_values"
        ),
        F.count("*").alias("distinct_values"),
        most_frequent("value", "count").alias("top_value"),
    )


def decoded_events(messages: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Every event message as a typed row, with its wall-clock time and ``ok`` or its fault as ``outcome``."""
    events = parsing.parse_timed_messages(messages)
    outcome = F.coalesce("fault", F.lit("ok"))
    return events.select(
        "msg_id",
        *EVENT_FIELDS,
        zone.wall_clock("ts").alias("event_time"),
        outcome.alias("outcome"),
    )


def decoded_logs(messages: DataFrame) -> DataFrame:
    """Every structured log message as a typed row, flagged if it is ``malformed``."""
    records = parsing.parse_log_messages(messages)
    return records.select(
        "msg_id", *LOG_FIELDS, F.col("fault").isNotNull().alias("malformed")
    )


def schema_drift(messages: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """The keys and JSON types in each day's well-formed event messages, and which keys are declared."""
    sealed = parsing.with_column_computed_once(
        messages, "sealed", json_objects.parse_tagged_map(F.col("payload"))
    )
    members, key = F.col("members"), F.col("key")
    is_last_repeat = F.array_position(F.reverse(F.map_keys(members)), key) == F.size(
        members
    ) - F.col("pos")
    return (
        sealed.withColumns(
            {
                "members": json_objects.unwrap_parsed_json(F.col("sealed")),
                "day": zone.day(arrival_millis()),
            }
        )
        .select("msg_id", "day", members, F.posexplode(members))
        .filter(is_last_repeat)
        .withColumns(
            {
                "field": json_objects.strip_type_tag(key),
                "json_type": json_objects.json_type(F.col("value")),
            }
        )
        .groupBy("day", "field", "json_type")
        .agg(F.count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
        .withColumn("declared", F.col("field").isin(*EVENT_FIELDS))
    )


def beacon_report(lines: DataFrame) -> DataFrame:
    """Events per app, kind and HTTP status, from a SQL statement that parses the raw lines itself."""
    register_functions(lines.sparkSession)
    return lines.sparkSession.sql(BEACON_REPORT, lines=lines)


def reconcile_line_counts(lines: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Each day's raw lines, split by where they leave the way to the event index or that they arrive."""
    events = parsing.parse_event_times(
        parsing.parse_requests(parsing.parse_lines(lines))
    )
    fault = F.col("fault")
    fate = (
        F.when(fault.isNull(), "indexed")
        .when(fault == log_line.NO_MATCH, "unmatched")
        .when(~fault.isin(parsing.NO_TS, parsing.BAD_TS), "rejected")
        .when(~F.col("has_query"), "no_query")
        .otherwise(fault)
    )
    fates = (
        "rejected",
        "unmatched",
        "no_query",
        parsing.NO_TS,
        parsing.BAD_TS,
        "indexed",
    )
    return (
        events.withColumn("fate", fate)
        .groupBy(zone.day(arrival_millis()).alias("day"))
        .agg(
            F.count("*").alias("lines"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in fates],
            F.count_if(fault.isNull() & is_view()).alias("page_views"),
        )
    )
