"""Exact audience metrics: active, new and returning visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import (
    DAY,
    MINUTE,
    SITE_ZONE,
    Zone,
    floor_to,
    is_near_arrival,
)
from hitloom.functions.text import empty_to_null, all_non_empty
from hitloom.operators.components import connected_components
from hitloom.operators.events import (
    is_click,
    is_view,
    get_timestamped_events,
    get_visitor_events,
)
from hitloom.operators.joins import lookup_join
from hitloom.operators.parsing import drop_rejected, parse_requests
from hitloom.operators.ranking import most_frequent, top_n_per_group
from hitloom.operators.sessions import VISITOR
from hitloom.workspace import materialize

_WEEK_DAYS = 7
_SWEEP_SLICE = 10 * MINUTE


def daily_audience(events: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Count views, clicks, distinct visitors and new visitors per app and day."""
    visitor_days = (
        get_timestamped_events(events.filter(all_non_empty("app")))
        .groupBy("app", empty_to_null("uid").alias("uid"), zone.day("ts").alias("day"))
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_click()).alias("click_count"),
        )
        .withColumn("first_day", F.min("day").over(Window.partitionBy(*VISITOR)))
    )
    return visitor_days.groupBy("app", "day").agg(
        F.sum("views").alias("views"),
        F.sum("click_count").alias("click_count"),
        F.count("uid").alias("visitors"),
        F.count(F.when(F.col("day") == F.col("first_day"), F.col("uid"))).alias(
            "new_visitors"
        ),
    )


def rolling_active(events: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Compute each app's daily and rolling seven-day active visitors, and their ratio (DAU/WAU).

    Each active day counts the visitor for a week or until their next active day, whichever comes first.
    This avoids double counting without a second distinct count.
    """
    next_active_day = F.lead("day").over(Window.partitionBy(*VISITOR).orderBy("day"))
    return (
        _active_days(get_visitor_events(events), zone)
        .withColumn(
            "counts_for", F.least(F.datediff(next_active_day, "day"), F.lit(_WEEK_DAYS))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("counts_for") - 1)))
        .groupBy("app", F.date_add("day", "age").alias("day"))
        .agg(
            F.count_if(F.col("age") == 0).alias("daily_active"),
            F.count("*").alias("weekly_active"),
        )
        .filter(F.col("daily_active") > 0)
        .withColumn("stickiness", F.col("daily_active") / F.col("weekly_active"))
    )


def retention(
    events: DataFrame, clock_tolerance: int = DAY, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Compute daily cohort retention per app, grouping visitors by their first active day."""
    cohort_window = Window.partitionBy("app", "cohort_day")
    return (
        _active_days(
            get_visitor_events(events).filter(is_near_arrival("ts", clock_tolerance)),
            zone,
        )
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy(*VISITOR)))
        .groupBy(
            "app", "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
        )
        .agg(F.count("*").alias("active"))
        .select(
            "app",
            "cohort_day",
            "days_later",
            F.max("active").over(cohort_window).alias("cohort_size"),
            "active",
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def _active_days(events: DataFrame, zone: Zone) -> DataFrame:
    return events.select(*VISITOR, zone.day("ts").alias("day")).distinct()


def peak_concurrent_visitors(
    events: DataFrame, timeout: int = 5 * MINUTE, zone: Zone = SITE_ZONE
) -> DataFrame:
    """Compute peak concurrent visitors per app and day. Visitors stay online for ``timeout`` after an event.

    The running sum of arrivals and departures is computed within short time slices and then across
    each day's slices, so a busy app's day is not processed by a single task.
    """
    slice_window = Window.partitionBy("app", "slice").orderBy("ms")
    preceding_slices = (
        Window.partitionBy("app", "day")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _concurrency_deltas(events, timeout, zone)
        .withColumn("slice", zone.floor("ms", _SWEEP_SLICE))
        .withColumn("gain", F.sum("change").over(slice_window))
        .groupBy("app", "slice")
        .agg(
            F.sum("change").alias("change"),
            F.max("gain").alias("gain"),
            most_frequent("ms", "gain").alias("ms"),
        )
        .withColumn("day", zone.day("slice"))
        .withColumn(
            "online",
            F.col("gain")
            + F.coalesce(F.sum("change").over(preceding_slices), F.lit(0)),
        )
        .groupBy("app", "day")
        .agg(
            F.max("online").alias("peak_visitors"),
            most_frequent("ms", "online").alias("peak_ms"),
        )
        .filter(F.col("peak_visitors") > 0)
    )


def _concurrency_deltas(events: DataFrame, timeout: int, zone: Zone) -> DataFrame:
    """Return the net ``change`` in online visitors per app and ``ms``, with each day starting from zero."""
    if 2 * timeout > DAY:
        raise ValueError("presence must be at most half a day")
    next_start = F.lead("start").over(Window.partitionBy(*VISITOR).orderBy("start"))
    intervals = (
        get_visitor_events(events)
        .groupBy(*VISITOR, floor_to("ts", timeout))
        .agg(F.min("ts").alias("start"), (F.max("ts") + timeout).alias("end"))
        .withColumn("end", F.least("end", next_start))
    )
    midnight = zone.floor("end", DAY)
    boundaries = [
        (F.col("start"), 1),
        (F.when(midnight > F.col("start"), midnight), 1),
        (F.col("end"), -1),
    ]
    delta_array = F.array(
        *[
            F.struct(ms.alias("ms"), F.lit(delta).alias("change"))
            for ms, delta in boundaries
        ]
    )
    deltas = intervals.select("app", F.inline(delta_array)).filter(
        F.col("ms").isNotNull()
    )
    return deltas.groupBy("app", "ms").agg(F.sum("change").alias("change"))


def identity_groups(records: DataFrame, max_uids: int = 10) -> DataFrame:
    """Group the visitor ids in logged beacons into connected components linked by shared client addresses.

    An address with more than ``max_uids`` ids is treated as a gateway and contributes no edges.
    """
    beacons = drop_rejected(parse_requests(records, ["uid"])).filter(
        all_non_empty("uid")
    )
    uid_clients = materialize(
        beacons.select("uid", http.client().alias("client")).distinct(), "sightings"
    )
    # One id beyond the limit is enough to detect a gateway.
    shared_clients = (
        top_n_per_group(
            uid_clients.filter(F.col("client").isNotNull()),
            ["client"],
            ["uid"],
            max_uids + 1,
        )
        .groupBy("client")
        .agg(F.collect_list("uid").alias("uids"))
        .filter(F.size("uids").between(2, max_uids))
    )
    edges = shared_clients.select(
        F.explode("uids").alias("node"), F.array_min("uids").alias("other")
    )
    components = connected_components(edges)
    group_sizes = components.groupBy(F.col("root").alias("group_uid")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    uid_groups = (
        uid_clients.select("uid", F.col("uid").alias("root"))
        .unionByName(components.withColumnRenamed("node", "uid"))
        .groupBy("uid")
        .agg(F.min("root").alias("group_uid"))
    )
    return lookup_join(uid_groups, group_sizes, ["group_uid"], "left").fillna(
        {"group_size": 1}
    )
