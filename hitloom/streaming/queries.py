"""Run a live view over the tables in a data directory, using a new scratch directory, and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators.parsing import parse_event_messages
from hitloom.sources.tables import stream_table
from hitloom.streaming import dashboards, engagement, visitors
from hitloom.streaming.live_view import LiveView
from hitloom.workspace import new_scratch_path


def stream_clicks_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per minute, app and action in the event messages."""
    return _process_backlog(
        dashboards.ClickCounts,
        parse_event_messages(stream_table(spark, data_dir, "event_messages")),
    )


def stream_sliding_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors per app in sliding five-minute windows."""
    return _process_backlog(
        dashboards.RecentVisitors, stream_table(spark, data_dir, "tracked_events")
    )


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed pages per app and hour."""
    return _process_backlog(
        dashboards.TopPages, stream_table(spark, data_dir, "tracked_events")
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server error rate alerts from the raw access log lines."""
    return _process_backlog(
        dashboards.ErrorAlerts, stream_table(spark, data_dir, "access_lines")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tracked events, keeping the first occurrence of each."""
    return _process_backlog(
        visitors.DeduplicatedEvents, stream_table(spark, data_dir, "tracked_events")
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tracked events and return the closed sessions."""
    return _process_backlog(
        visitors.ClosedSessions, stream_table(spark, data_dir, "tracked_events")
    )


def stream_view_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views followed by a click within one minute."""
    return _process_backlog(
        engagement.EngagedViews, stream_table(spark, data_dir, "tracked_events")
    )


def stream_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per app and visitor."""
    return _process_backlog(
        visitors.VisitorProfiles, stream_table(spark, data_dir, "tracked_events")
    )


def _process_backlog(
    view_factory: Callable[[SparkSession, str], LiveView], feed: DataFrame
) -> DataFrame:
    scratch_dir = new_scratch_path(feed.sparkSession, "live-view")
    view = view_factory(feed.sparkSession, f"{scratch_dir}/output")
    view.start(feed, f"{scratch_dir}/checkpoint").awaitTermination()
    return view.read()
