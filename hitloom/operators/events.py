"""Common event and log record filters used by most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import MINUTE, floor_to, is_millis
from hitloom.functions.text import all_non_empty
from hitloom.operators.parsing import parse_event_times
from hitloom.schemas import CLICK, PAGE_VIEW


def is_view() -> Column:
    """Return whether an event is a page view. Event types are case-sensitive."""
    return F.col("evt") == PAGE_VIEW


def is_click() -> Column:
    """Return whether an event is a click."""
    return F.col("evt") == CLICK


def get_timestamped_events(events: DataFrame) -> DataFrame:
    """Return events with no fault and a valid client timestamp, with ``ts`` parsed to epoch milliseconds."""
    return parse_event_times(events).filter(F.col("fault").isNull()).drop("fault")


def get_timestamped_views(events: DataFrame) -> DataFrame:
    """Return the timestamped events that are page views."""
    return get_timestamped_events(events.filter(is_view()))


def get_visitor_events(events: DataFrame) -> DataFrame:
    """Return the timestamped events with a non-empty ``app`` and ``uid``."""
    return get_timestamped_events(events.filter(all_non_empty("app", "uid")))


def get_timestamped_records(records: DataFrame) -> DataFrame:
    """Return log records with a valid server timestamp."""
    return records.filter(is_millis("time_local"))


def count_views_per_minute(events: DataFrame) -> DataFrame:
    """Count page views by minute of the client timestamp (``ts``), ``app`` and ``url``.

    Events are not deduplicated. Null and empty values of ``app`` or ``url`` are grouped separately.
    """
    return (
        get_timestamped_views(events)
        .groupBy(floor_to("ts", MINUTE).alias("ts"), "app", "url")
        .count()
    )
