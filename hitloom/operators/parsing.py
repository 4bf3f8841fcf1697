"""Parse raw log lines, request query strings and JSON messages into columns.

The ``parse_*`` functions keep every input row and column and add a ``fault`` column that is null for
valid rows, so one pass can feed both a job's output and its quarantine. They support batch and
streaming DataFrames, never shuffle, and run entirely in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions import json_objects, log_line, query_string
from hitloom.functions.clock import SITE_ZONE, AnyZone, arrival_millis, parse_millis
from hitloom.schemas import EVENT_FIELDS, LOG_FIELDS

MALFORMED = "malformed"
NO_TS = "no_ts"
BAD_TS = "bad_ts"
TS_AHEAD = "ts_ahead"


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter that it pushes down. It can't push a
    filter below the generator that produces the filtered column.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def is_rejected() -> Column:
    """Return whether a row's fault excludes it from the output. Unmatched lines are kept as placeholders."""
    return F.coalesce(F.col("fault") != log_line.NO_MATCH, F.lit(False))


def drop_rejected(parsed: DataFrame) -> DataFrame:
    """Filter out rejected rows."""
    return parsed.filter(~is_rejected())


def fail_on_rejects(parsed: DataFrame, text_col: str) -> DataFrame:
    """Pass rows through unchanged, but fail the job on a rejected row, reporting its fault and ``text_col``."""
    error = F.raise_error(F.concat_ws(": ", "fault", text_col))
    return parsed.filter(F.when(is_rejected(), error).otherwise(True))


def parse_lines(
    lines: DataFrame,
    server_zone: AnyZone | None = SITE_ZONE,
    fallback_ms: Column | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Parse ``log`` into the nine log fields, plus ``utc_offset`` and ``printed_ms`` as logged.

    ``time_local`` is the timestamp interpreted in ``server_zone``, or with its logged offset if that is
    ``None``. Unmatched lines get empty fields and ``fallback_ms``, which defaults to their arrival time.
    If ``lenient``, they are first retried with a pattern that allows common variations.
    """
    df = lines.withColumn(
        "_fallback", arrival_millis() if fallback_ms is None else fallback_ms
    )
    df = with_column_computed_once(df, "_parts", F.expr(log_line.split_line("log")))
    if lenient:
        lenient_sql = (
            f"if(_parts[0] = '', {log_line.split_line_leniently('log')}, _parts)"
        )
        df = with_column_computed_once(df, "_parts", F.expr(lenient_sql))
    df = with_column_computed_once(
        df, "printed_ms", F.expr(log_line.parse_logged_millis("_parts"))
    )
    new_columns = log_line.extract_log_fields(
        "_parts", "printed_ms", "_fallback", server_zone
    ) | {
        "utc_offset": log_line.extract_utc_offset("_parts"),
        "fault": log_line.fault("_parts", "printed_ms"),
    }
    return df.withColumns(
        {name: F.expr(sql) for name, sql in new_columns.items()}
    ).drop("_parts", "_fallback")


def parse_requests(records: DataFrame, keys: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse the query string of ``request``, adding ``has_query`` and one column per parameter in ``keys``.

    Without a query string, all parameter columns are empty; otherwise, missing parameters are null.
    """
    param_columns = {
        key: F.expr(query_string.value("_query", "_decoded", key)) for key in keys
    }
    new_columns = param_columns | {"has_query": F.col("_query") != ""}
    return (
        _parse_query_string(records).withColumns(new_columns).drop("_query", "_decoded")
    )


def explode_parameters(records: DataFrame) -> DataFrame:
    """Explode each valid request into one row per query parameter, with ``param`` and ``value`` columns."""
    valid_df = drop_rejected(_parse_query_string(records))
    return valid_df.select(
        *records.columns, F.inline(F.expr(query_string.entries("_decoded")))
    )


def _parse_query_string(records: DataFrame) -> DataFrame:
    df = with_column_computed_once(
        records, "_query", F.expr(query_string.extract_raw_query("request"))
    )
    df = with_column_computed_once(
        df, "_decoded", F.expr(query_string.decode("_query"))
    )
    return _with_fault(df, F.expr(query_string.fault("_query", "_decoded")))


def parse_event_messages(messages: DataFrame) -> DataFrame:
    """Parse a JSON ``payload`` into the six event fields as strings; all null if it is malformed."""
    df = _parse_json_object(messages, EVENT_FIELDS)
    parsed = F.col("_object")
    return _extract_fields(
        df, {name: parsed[name] for name in EVENT_FIELDS}, parsed.isNotNull()
    )


def parse_log_messages(messages: DataFrame) -> DataFrame:
    """Parse a JSON ``payload`` into the nine log fields; all null if it is malformed.

    A payload is also malformed if ``time_local`` is present but not a 64-bit integer (quoted or unquoted).
    """
    df = _parse_json_object(messages, LOG_FIELDS)
    parsed = F.col("_object")
    time_text = parsed["time_local"]
    time_ms = F.when(time_text.rlike(r"\A-?[0-9]+\z"), time_text.try_cast("bigint"))
    well_formed = parsed.isNotNull() & (time_text.isNull() | time_ms.isNotNull())
    return _extract_fields(
        df,
        {name: parsed[name] for name in LOG_FIELDS} | {"time_local": time_ms},
        well_formed,
    )


def _parse_json_object(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    df = with_column_computed_once(
        messages, "_object", json_objects.parse_json_fields(F.col("payload"), fields)
    )
    return df.withColumn("_object", json_objects.unwrap_parsed_json(F.col("_object")))


def _extract_fields(
    df: DataFrame, fields: dict[str, Column], well_formed: Column
) -> DataFrame:
    validated = df.withColumn("fault", F.when(~well_formed, MALFORMED))
    values = {
        name: F.when(F.col("fault").isNull(), value) for name, value in fields.items()
    }
    return validated.withColumns(values).drop("_object")


def parse_event_times(events: DataFrame) -> DataFrame:
    """Parse the client's ``ts`` string into epoch milliseconds; null if missing or invalid."""
    df = with_column_computed_once(events, "_millis", parse_millis("ts"))
    fault = F.when(F.coalesce("ts", F.lit("")) == "", NO_TS).when(
        F.col("_millis").isNull(), BAD_TS
    )
    return _with_fault(df, fault).withColumn("ts", F.col("_millis")).drop("_millis")


def parse_timed_messages(
    messages: DataFrame, max_ahead_ms: int | None = None
) -> DataFrame:
    """Parse event messages and convert ``ts`` to epoch milliseconds.

    If ``max_ahead_ms`` is set, a timestamp further than that ahead of the arrival time is also a fault.
    """
    events = parse_event_times(parse_event_messages(messages))
    if max_ahead_ms is None:
        return events
    return _with_fault(
        events, F.when(F.col("ts") > arrival_millis() + max_ahead_ms, TS_AHEAD)
    )


def _with_fault(df: DataFrame, fault: Column) -> DataFrame:
    """Record a fault unless an earlier step already found one."""
    return df.withColumn(
        "fault", F.coalesce("fault", fault) if "fault" in df.columns else fault
    )
