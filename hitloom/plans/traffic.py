"""Server-side reports over structured access logs. Duplicate rows are counted unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import MINUTE, SITE_ZONE, Zone, floor_to, format_interval
from hitloom.functions.text import placeholder_to_null, all_non_empty
from hitloom.operators.events import get_timestamped_records
from hitloom.operators.ordered import with_lookback_slices
from hitloom.operators.parsing import drop_rejected, parse_requests
from hitloom.operators.ranking import most_frequent, top_n_per_group, with_group_total

CAMPAIGN_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def per_minute(records: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Aggregate requests, status classes, bytes and distinct clients for each minute that has requests."""
    status_class = F.col("status_class")
    return (
        get_timestamped_records(records)
        .withColumn("status_class", F.coalesce(http.status_class(), F.lit(0)))
        .groupBy(zone.wall_clock(floor_to("time_local", MINUTE)).alias("minute_start"))
        .agg(
            F.count("*").alias("requests"),
            *[
                F.count_if(status_class == digit).alias(f"status_{digit}xx")
                for digit in (2, 3, 4, 5)
            ],
            F.count_if(~status_class.between(2, 5)).alias("status_other"),
            F.coalesce(F.sum(http.response_bytes()), F.lit(0)).alias("bytes_sent"),
            F.count_distinct(http.client()).alias("client_count"),
        )
    )


def top_routes(
    records: DataFrame, limit: int = 20, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Return each day's top (method, route) pairs by request count, with their server error counts."""
    route_counts = (
        get_timestamped_records(records)
        .filter(http.has_target())
        .groupBy(
            zone.day("time_local").alias("day"),
            http.method().alias("method"),
            http.route().alias("route"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(http.is_server_error()).alias("server_errors"),
        )
    )
    ranked = top_n_per_group(
        route_counts, ["day"], [F.desc("requests"), "route", "method"], limit
    )
    return ranked.select(
        "day", "position", "method", "route", "requests", "server_errors"
    )


def outages(
    records: DataFrame, min_errors: int = 2, min_error_percent: int = 20
) -> DataFrame:
    """Find runs of consecutive minutes in which server errors meet both the count and rate thresholds."""
    errors = F.col("errors")
    failing_minutes = (
        get_timestamped_records(records)
        .filter(http.status_class().isNotNull())
        .groupBy(F.timestamp_millis(floor_to("time_local", MINUTE)).alias("minute"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(http.is_server_error()).alias("errors"),
        )
        .filter(
            (errors >= min_errors)
            & (errors * 100 >= F.col("requests") * min_error_percent)
        )
    )
    outage_windows = failing_minutes.groupBy(
        F.session_window("minute", format_interval(MINUTE)).alias("run")
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum(errors).alias("errors"),
        F.max(errors).alias("peak_errors"),
    )
    window_bounds = [
        F.unix_millis("run.start").alias("start_ms"),
        F.unix_millis("run.end").alias("end_ms"),
    ]
    return outage_windows.select(*window_bounds, "requests", "errors", "peak_errors")


def peak_rates(records: DataFrame, window_ms: int = MINUTE) -> DataFrame:
    """Find each client's peak request count in a sliding window of ``window_ms``.

    ``peak_ms`` is the end of the earliest window with that count. Replayed messages are deduplicated.
    """
    is_not_found = (F.col("status") == "404").alias("is_miss")
    counts_by_timestamp = (
        get_timestamped_records(records)
        .select("msg_id", http.client().alias("client"), "time_local", is_not_found)
        .filter(F.col("client").isNotNull())
        .distinct()
        .groupBy("client", "time_local")
        .agg(F.count("*").alias("requests"), F.count_if("is_miss").alias("not_found"))
    )
    # Subtract two running totals: Spark recomputes a sliding frame for every row,
    # but updates an expanding frame incrementally.
    window_spec = Window.partitionBy("client", "slice").orderBy("time_local")
    running_total = F.sum("requests").over(
        window_spec.rangeBetween(Window.unboundedPreceding, 0)
    )
    total_before_window = F.sum("requests").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    return (
        with_lookback_slices(
            counts_by_timestamp, "time_local", window_ms, slice_width=10 * window_ms
        )
        .withColumn("load", running_total - F.coalesce(total_before_window, F.lit(0)))
        .filter(~F.col("is_copy"))
        .groupBy("client")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("not_found").alias("not_found"),
            F.max("load").alias("peak_requests"),
            most_frequent("time_local", "load").alias("peak_ms"),
        )
    )


def referers(records: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Count daily requests per referer host, with each host's share of the daily total."""
    host_counts = (
        get_timestamped_records(records)
        .filter(all_non_empty("request"))
        .groupBy(zone.day("time_local").alias("day"), http.referer_host().alias("host"))
        .agg(F.count("*").alias("requests"))
    )
    share = F.col("requests") / F.col("total")
    return with_group_total(host_counts, "requests", ["day"]).select(
        "day", "host", "requests", share.alias("share")
    )


def user_agents(records: DataFrame) -> DataFrame:
    """Compute request count, traffic share and distinct clients per user agent product and major version."""
    agent_counts = (
        records.filter(all_non_empty("request"))
        .groupBy(
            http.agent_product().alias("product"), http.agent_major().alias("major")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(http.client()).alias("client_count"),
        )
    )
    shares = with_group_total(agent_counts, "requests", []).withColumn(
        "share", F.col("requests") / F.col("total")
    )
    return shares.select("product", "major", "requests", "share", "client_count")


def missing_paths(records: DataFrame) -> DataFrame:
    """Find paths that return 404, each with its top referer and the time of its last 200 response."""
    is_not_found = F.col("status") == "404"
    request_time = F.col("time_local")
    referer_stats = (
        get_timestamped_records(records)
        .filter(http.has_target() & F.col("status").isin("200", "404"))
        .groupBy(
            http.path().alias("path"),
            F.when(is_not_found, placeholder_to_null("http_referer")).alias("referer"),
        )
        .agg(
            F.count_if(is_not_found).alias("misses"),
            F.min(F.when(is_not_found, request_time)).alias("first_miss_ms"),
            F.max(F.when(is_not_found, request_time)).alias("last_miss_ms"),
            F.max(F.when(~is_not_found, request_time)).alias("last_ok_ms"),
        )
    )
    path_stats = referer_stats.groupBy("path").agg(
        F.sum("misses").alias("misses"),
        F.min("first_miss_ms").alias("first_miss_ms"),
        F.max("last_miss_ms").alias("last_miss_ms"),
        most_frequent("referer", "misses").alias("top_referer"),
        F.max("last_ok_ms").alias("last_ok_ms"),
    )
    return path_stats.filter(F.col("misses") > 0)


def campaigns(records: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Count daily hits and distinct clients per campaign source, medium and name."""
    return (
        drop_rejected(parse_requests(get_timestamped_records(records), CAMPAIGN_KEYS))
        .filter(all_non_empty("utm_source"))
        .groupBy(zone.day("time_local").alias("day"), *CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(http.client()).alias("client_count"),
        )
    )
