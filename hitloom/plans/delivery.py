"""Feed delivery metrics: late events, idle shards, clock skew and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    SITE_ZONE,
    Zone,
    arrival_millis,
    floor_to,
    parse_millis,
)
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import (
    is_view,
    get_timestamped_events,
    get_timestamped_records,
)
from hitloom.operators.ordered import (
    with_balanced_slices,
    with_lag_and_lead,
    with_preceding_aggregate,
)
from hitloom.operators.parsing import parse_lines, parse_requests
from hitloom.operators.ranking import percentiles, with_rank_range
from hitloom.schemas import EVENT_FIELDS
from hitloom.streaming.page_views import IDLE_TIMEOUT, MAX_AHEAD, WATERMARK_DELAY

# Roughly the square root of the range of timestamp differences, which bounds both slice size and slice count.
_VALUE_SLICE = 1 << 22


def late_views(
    events: DataFrame,
    delays_s: Sequence[int] = (5, 60, 600, 3600),
    max_ahead: int = MAX_AHEAD,
    zone: Zone = SITE_ZONE,
) -> DataFrame:
    """Count the page views per day that each watermark delay would have dropped."""
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_s"),
            F.count_if(F.col("overdue") >= delay * SECOND).alias("late_views"),
        )
        for delay in delays_s
    ]
    return (
        _replayed_views(events, max_ahead, zone)
        .groupBy("day")
        .agg(F.count("*").alias("views"), F.array(*late_counts).alias("by_delay"))
        .select("day", "views", F.inline("by_delay"))
        .select("day", "delay_s", "views", "late_views")
    )


def required_watermark_delays(
    events: DataFrame, max_ahead: int = MAX_AHEAD, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Compute the minimum watermark delays, in whole seconds, that retain 90, 95, 99 and 100% of each day's views."""
    required_delay = F.greatest(F.floor(F.col("overdue") / SECOND) + 1, F.lit(0))
    histogram = (
        _replayed_views(events, max_ahead, zone)
        .groupBy("day", required_delay.alias("delay_s"))
        .count()
    )
    percent_by_column = {f"keeps_{percent}_s": percent for percent in (90, 95, 99, 100)}
    ranked = with_rank_range(histogram, ["day"], "delay_s", _VALUE_SLICE)
    return ranked.groupBy("day").agg(
        F.sum("count").alias("views"), *percentiles("delay_s", percent_by_column)
    )


def _replayed_views(events: DataFrame, max_ahead: int, zone: Zone) -> DataFrame:
    """Return deduplicated page views with their arrival ``day`` and lateness (``overdue``).

    Events are replayed in arrival order, excluding timestamps more than ``max_ahead`` in the future.
    ``overdue`` is the maximum event time seen before a view minus the end of the view's one-minute window.
    """
    valid_events = get_timestamped_events(events).filter(
        F.col("ts") <= arrival_millis() + max_ahead
    )
    sort_keys = ["arrival_us", "msg_id"]
    arrivals = valid_events.withColumns(
        {"arrival_us": F.unix_micros("received_at"), "is_view": is_view()}
    )
    deduplicated = with_balanced_slices(
        arrivals.select(*sort_keys, "ts", "is_view"), *sort_keys
    ).distinct()
    views = with_preceding_aggregate(
        deduplicated, "high_mark", F.max, F.col("ts"), [], sort_keys
    ).filter("is_view")
    return views.select(
        zone.day(F.unix_millis(F.timestamp_micros("arrival_us"))).alias("day"),
        (F.col("high_mark") - floor_to("ts", MINUTE) - MINUTE).alias("overdue"),
    )


def delivery_lag(lines: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Compute server-to-broker latency percentiles for raw lines, per shard and arrival hour.

    Timestamps are parsed with their logged UTC offsets, so a server in another time zone doesn't look delayed.
    """
    histogram = (
        parse_lines(lines, server_zone=None)
        .filter(F.col("fault").isNull())
        .withColumn("hour_start", zone.wall_clock(zone.floor(arrival_millis(), HOUR)))
        .groupBy(
            "shard", "hour_start", (arrival_millis() - F.col("time_local")).alias("lag")
        )
        .count()
    )
    lag_percentiles = percentiles(
        "lag", {"median_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100}
    )
    ranked = with_rank_range(histogram, ["shard", "hour_start"], "lag", _VALUE_SLICE)
    return ranked.groupBy("shard", "hour_start").agg(
        F.sum("count").alias("lines"), *lag_percentiles
    )


def idle_gaps(
    messages: DataFrame, timeout: int = IDLE_TIMEOUT, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Report the count and duration of idle gaps longer than ``timeout``, by shard and the day each gap ended."""
    arrivals = messages.groupBy("shard", arrival_millis().alias("ms")).count()
    lagged = with_lag_and_lead(
        arrivals.withColumn("slice", floor_to("ms", HOUR)),
        ["shard"],
        ["ms"],
        F.col("ms"),
    )
    gap = F.coalesce(F.col("ms") - F.col("previous"), F.when(F.col("count") > 1, 0))
    return lagged.groupBy("shard", zone.day("ms").alias("day")).agg(
        F.sum("count").alias("messages"),
        F.count_if(gap > timeout).alias("idle_gaps"),
        F.sum(F.when(gap > timeout, gap).otherwise(0)).alias("idle_ms"),
        F.max(gap).alias("longest_gap_ms"),
    )


def clock_skew(records: DataFrame, tolerance: int = WATERMARK_DELAY) -> DataFrame:
    """Count events per app whose client-server clock skew exceeds ``tolerance``, with exact skew percentiles."""
    events = get_timestamped_events(
        parse_requests(get_timestamped_records(records), ["app", "ts"])
    )
    histogram = events.groupBy(
        "app", (F.col("ts") - F.col("time_local")).alias("skew")
    ).count()
    skew, count = F.col("skew"), F.col("count")
    return (
        with_rank_range(histogram, ["app"], "skew", _VALUE_SLICE)
        .groupBy("app")
        .agg(
            F.sum(count).alias("events"),
            F.sum(F.when(skew > tolerance, count).otherwise(0)).alias("ahead"),
            F.sum(F.when(skew < -tolerance, count).otherwise(0)).alias("behind"),
            *percentiles("skew", {"p01_ms": 1, "median_ms": 50, "p99_ms": 99}),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first ``msg_id`` to arrive and counting each event's rows and messages.

    Events without a visitor id or a valid timestamp can't be uniquely identified and are dropped.
    """
    identifiable_events = events.filter(
        all_non_empty("uid") & parse_millis("ts").isNotNull()
    )
    messages = identifiable_events.groupBy(
        *EVENT_FIELDS, "received_at", "msg_id"
    ).count()
    return (
        messages.groupBy(*EVENT_FIELDS)
        .agg(
            F.min(F.struct("received_at", "msg_id"))["msg_id"].alias("msg_id"),
            F.sum("count").alias("copies"),
            F.count("*").alias("messages"),
        )
        .select("msg_id", *EVENT_FIELDS, "copies", "messages")
    )


def with_idle_shards(
    windows: DataFrame,
    messages: DataFrame,
    delay: int = WATERMARK_DELAY,
    timeout: int = IDLE_TIMEOUT,
) -> DataFrame:
    """Add ``idle_shards``, the number of shards that each one-minute window closed without waiting for.

    A shard is idle if it delivered no messages in the ``timeout`` before the window was due to close.
    """
    window_start = floor_to(arrival_millis() - delay, MINUTE)
    recent_messages = messages.filter(
        window_start + MINUTE + delay - arrival_millis() <= timeout
    )
    active_counts = recent_messages.groupBy(window_start.alias("ts")).agg(
        F.count_distinct("shard").alias("active")
    )
    idle_count = messages.agg(F.count_distinct("shard")).scalar() - F.zeroifnull(
        "active"
    )
    return windows.join(active_counts, "ts", "left").select(
        *windows.columns, idle_count.alias("idle_shards")
    )
