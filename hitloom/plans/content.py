"""Page view rollups, time series and trends. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SITE_ZONE,
    Zone,
    floor_to,
    is_near_arrival,
)
from hitloom.functions.text import empty_to_null, all_non_empty
from hitloom.operators.events import (
    is_view,
    count_views_per_minute,
    get_timestamped_views,
)
from hitloom.operators.ranking import most_frequent, top_n_per_group

QUARTER_HOUR = 15 * MINUTE


def rollups(events: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Aggregate total and peak per-minute views by ``grain`` (hour, day) and ``scope`` (page, app, all)."""
    scope = (
        F.when(F.grouping("app") == 1, "all")
        .when(F.grouping("url") == 1, "app")
        .otherwise("page")
    )
    minute_counts = (
        count_views_per_minute(events)
        .groupingSets([["ts", "app", "url"], ["ts", "app"], ["ts"]], "ts", "app", "url")
        .agg(scope.alias("scope"), F.sum("count").alias("views"))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), zone.floor("ts", width).alias("period_start")
        )
        for grain, width in (("hour", HOUR), ("day", DAY))
    ]
    return (
        minute_counts.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "scope", "period_start", "app", "url")
        .agg(F.sum("views").alias("views"), F.max("views").alias("peak_minute_views"))
        .withColumn("period_start", zone.wall_clock("period_start"))
    )


def page_view_time_series(events: DataFrame, clock_tolerance: int = DAY) -> DataFrame:
    """Build gap-filled 15-minute view counts per app, with a one-hour moving average and a one-day lag.

    Timestamps more than ``clock_tolerance`` from their arrival time are excluded, because a single
    outlier could extend the series by years.
    """
    counts = (
        get_timestamped_views(events.filter(all_non_empty("app")))
        .filter(is_near_arrival("ts", clock_tolerance))
        .groupBy("app", floor_to("ts", QUARTER_HOUR).alias("counted_ms"))
        .count()
    )
    fill_end = (
        F.lead("counted_ms").over(Window.partitionBy("app").orderBy("counted_ms"))
        - QUARTER_HOUR
    )
    gap_filled = (
        counts.withColumn("until", F.coalesce(fill_end, "counted_ms"))
        .withColumn(
            "bucket_ms",
            F.explode(F.sequence("counted_ms", "until", F.lit(QUARTER_HOUR))),
        )
        .withColumn(
            "views",
            F.when(F.col("bucket_ms") == F.col("counted_ms"), F.col("count")).otherwise(
                0
            ),
        )
    )
    app_window = Window.partitionBy("app").orderBy("bucket_ms")
    return gap_filled.select(
        "app",
        "bucket_ms",
        "views",
        F.avg("views")
        .over(app_window.rowsBetween(1 - HOUR // QUARTER_HOUR, 0))
        .alias("hour_mean"),
        F.lag("views", DAY // QUARTER_HOUR).over(app_window).alias("day_before"),
    )


def detect_spikes(events: DataFrame, min_views: int = 5, factor: int = 4) -> DataFrame:
    """Return the minutes in which an app's views exceed ``factor`` times the preceding hour's per-minute mean."""
    minute_counts = (
        count_views_per_minute(events.filter(all_non_empty("app")))
        .groupBy("app", F.col("ts").alias("minute_ms"))
        .agg(
            F.sum("count").alias("views"),
            most_frequent(empty_to_null("url"), "count").alias("top_url"),
        )
    )
    previous_hour_window = (
        Window.partitionBy("app").orderBy("minute_ms").rangeBetween(-HOUR, -1)
    )
    views = F.col("views")
    return (
        minute_counts.withColumn(
            "hour_views", F.coalesce(F.sum(views).over(previous_hour_window), F.lit(0))
        )
        .filter(
            (views >= min_views)
            & (views * (HOUR // MINUTE) > F.col("hour_views") * factor)
        )
        .select("app", "minute_ms", "views", "hour_views", "top_url")
    )


def trending(events: DataFrame, limit: int = 10, zone: Zone = SITE_ZONE) -> DataFrame:
    """Return the top pages per app and day, ranked by day-over-day increase in views."""
    previous_day_window = (
        Window.partitionBy("app", "url")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    view_delta = F.col("views") - F.col("previous_views")
    trending_pages = (
        get_timestamped_views(events.filter(all_non_empty("app", "url")))
        .groupBy("app", "url", zone.day("ts").alias("day"))
        .agg(F.count("*").alias("views"))
        .withColumn(
            "previous_views",
            F.coalesce(F.sum("views").over(previous_day_window), F.lit(0)),
        )
        .filter(view_delta > 0)
    )
    ranked = top_n_per_group(
        trending_pages, ["app", "day"], [view_delta.desc(), "url"], limit
    )
    return ranked.select("app", "day", "position", "url", "views", "previous_views")


def section_rollups(events: DataFrame) -> DataFrame:
    """Count views and distinct visitors at every level of each app's URL hierarchy."""
    segments = F.col("segments")
    depth = F.col("depth")
    return (
        events.filter(is_view() & all_non_empty("app", "url"))
        .withColumn(
            "segments",
            F.array_remove(F.split(F.substring_index("url", "?", 1), "/"), ""),
        )
        .select(
            "app", "uid", segments, F.posexplode(segments).alias("level", "segment")
        )
        .withColumn("depth", F.col("level") + 1)
        .groupBy(
            "app",
            F.array_join(F.slice(segments, 1, depth), "/").alias("section"),
            depth,
        )
        .agg(
            F.count("*").alias("views"),
            F.count_if(depth == F.size(segments)).alias("own_views"),
            F.count_distinct(empty_to_null("uid")).alias("visitors"),
        )
    )
