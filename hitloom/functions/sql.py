"""SQL functions for parsing access-log lines and beacons::

    SELECT line.status, parse_beacon(line.request).url
    FROM (SELECT parse_access_log(log, to_millis(received_at)) AS line FROM access_lines)

``parse_access_log`` and ``parse_beacon`` return a struct, or null for rejected input. ``fallback_ms``
is the timestamp of the placeholder record for an unmatched line, and defaults to the current time. The
functions are defined in SQL, so Catalyst inlines them and they run in the JVM like built-ins.
"""

from pyspark.sql import SparkSession

from hitloom.functions import log_line, query_string
from hitloom.functions.clock import SITE_ZONE, Zone
from hitloom.schemas import EVENT_FIELDS


def register_functions(
    spark: SparkSession, server_zone: Zone | None = SITE_ZONE
) -> None:
    """Register the temporary SQL functions in the session."""
    definitions = {
        "to_millis(instant TIMESTAMP)": "unix_millis(instant)",
        "parse_access_log(log STRING, fallback_ms BIGINT DEFAULT NULL)": _parse_access_log(
            server_zone
        ),
        "parse_beacon(request STRING)": _parse_beacon(),
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _parse_access_log(server_zone: Zone | None) -> str:
    fallback_ms = "coalesce(fallback_ms, unix_millis(current_timestamp()))"
    is_accepted = (
        f"coalesce({log_line.fault('parts', 'printed')} = '{log_line.NO_MATCH}', true)"
    )
    result = _struct_if(
        is_accepted,
        log_line.extract_log_fields("parts", "printed", fallback_ms, server_zone),
    )
    return _let(
        "parts",
        log_line.split_line("log"),
        _let("printed", log_line.parse_logged_millis("parts"), result),
    )


def _parse_beacon() -> str:
    fields = {key: query_string.value("query", "decoded", key) for key in EVENT_FIELDS}
    result = _struct_if(f"{query_string.fault('query', 'decoded')} IS NULL", fields)
    return _let(
        "query",
        query_string.extract_raw_query("request"),
        _let("decoded", query_string.decode("query"), result),
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct_if(condition: str, fields: dict[str, str]) -> str:
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in fields.items()
    )
    return f"CASE WHEN {condition} THEN named_struct({struct_args}) END"
