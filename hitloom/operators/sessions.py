"""Visitor sessions and page-to-page transitions.

Visitor ids can be heavily skewed (a fleet of kiosks may share one), so these operators never sort
all of a visitor's events in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import MINUTE, floor_to
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import is_click, is_view, get_visitor_events
from hitloom.operators.ordered import with_balanced_slices, with_lag_and_lead

SESSION_GAP = 30 * MINUTE
VISITOR = ("app", "uid")


def sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per visitor session, splitting on inactivity of ``gap`` or more. Replays are deduplicated.

    Events in the same ``gap``-wide time slice always share a session, so they are pre-aggregated
    and only the slices are sorted.
    """
    deduplicated = (
        get_visitor_events(events)
        .select(*VISITOR, "ts", "msg_id", "evt", "url")
        .distinct()
    )
    page_view = F.when(
        is_view() & all_non_empty("url"), F.struct("ts", "msg_id", "url")
    )
    slices = deduplicated.groupBy(*VISITOR, floor_to("ts", gap)).agg(
        F.min("ts").alias("start_ms"),
        F.max("ts").alias("end_ms"),
        F.count("*").alias("events"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_click()).alias("click_count"),
        F.min(page_view).alias("entry"),
        F.max(page_view).alias("exit"),
    )
    visitor_window = Window.partitionBy(*VISITOR).orderBy("start_ms")
    is_new_session = F.col("start_ms") - F.lag("end_ms").over(visitor_window) >= gap
    return (
        slices.withColumn("session", F.count_if(is_new_session).over(visitor_window))
        .groupBy(*VISITOR, "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in ("events", "views", "click_count")],
            F.min("entry")["url"].alias("entry_url"),
            F.max("exit")["url"].alias("exit_url"),
        )
        .drop("session")
    )


def page_visits(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated, timestamped views with a non-empty ``app``, ``uid`` and ``url``, adding a ``slice``."""
    views = get_visitor_events(events.filter(is_view() & all_non_empty("url")))
    return with_balanced_slices(
        views.select(*VISITOR, "ts", "msg_id", "url", *extra_cols), "ts", "msg_id"
    ).distinct()


def with_moves(
    visits: DataFrame, keys: Sequence[str] = VISITOR, gap: int = SESSION_GAP
) -> DataFrame:
    """Flag session starts with ``is_entry``, and add the ``to_url`` and ``dwell_ms`` of each outgoing transition.

    Consecutive visits less than ``gap`` apart form a transition; both columns are null for a session's last visit.
    """
    windowed = with_lag_and_lead(visits, keys, ["ts", "msg_id"], F.struct("ts", "url"))
    dwell_ms = F.col("next.ts") - F.col("ts")
    return windowed.withColumns(
        {
            "is_entry": F.coalesce(
                F.col("ts") - F.col("previous.ts") >= gap, F.lit(True)
            ),
            "to_url": F.when(dwell_ms < gap, F.col("next.url")),
            "dwell_ms": F.when(dwell_ms < gap, dwell_ms),
        }
    ).drop("previous", "next")


def session_entry_paths(
    visits: DataFrame, depth: int, gap: int = SESSION_GAP
) -> DataFrame:
    """Return one row per session with its ``path``: the first ``depth`` pages, excluding reloads.

    A slice no longer than ``gap`` falls within one session and contributes at most its first
    ``depth`` pages, so only those rows are sorted across slices.
    """
    slice_window = Window.partitionBy(*VISITOR, "slice", "period")
    ordered_slice_window = slice_window.orderBy("ts", "msg_id")
    first_visits_per_slice = (
        visits.withColumn("period", floor_to("ts", gap))
        .withColumns(
            {
                "slice_end": F.max("ts").over(slice_window),
                "before": F.lag("url").over(ordered_slice_window),
            }
        )
        .filter(~F.col("url").eqNullSafe(F.col("before")))
        .withColumn("step", F.row_number().over(ordered_slice_window))
        .filter(F.col("step") <= depth)
    )
    visitor_window = Window.partitionBy(*VISITOR).orderBy("ts", "msg_id")
    is_new_session = F.coalesce(
        F.col("ts") - F.lag("slice_end").over(visitor_window) >= gap, F.lit(True)
    )
    steps = (
        first_visits_per_slice.withColumns(
            {"opens": is_new_session, "before": F.lag("url").over(visitor_window)}
        )
        .filter(F.col("opens") | (F.col("url") != F.col("before")))
        .withColumn("session", F.count_if("opens").over(visitor_window))
    )
    next_urls = [
        F.when(
            F.lead("session", offset).over(visitor_window) == F.col("session"),
            F.lead("url", offset).over(visitor_window),
        )
        for offset in range(1, depth)
    ]
    paths = steps.withColumn("path", F.array("url", *next_urls)).filter("opens")
    return paths.select(*VISITOR, F.array_compact("path").alias("path"))
