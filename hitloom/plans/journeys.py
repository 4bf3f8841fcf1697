"""Visitor journey reports: engagement, entry paths, click attribution, funnels and frequent page sets."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import HOUR
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import is_click, is_view, get_visitor_events
from hitloom.operators.joins import lookup_join, salted_lookup_join
from hitloom.operators.ordered import (
    with_balanced_slices,
    with_lookback_slices,
    with_preceding_aggregate,
)
from hitloom.operators.ranking import top_n_per_group
from hitloom.operators.sessions import (
    SESSION_GAP,
    VISITOR,
    page_visits,
    session_entry_paths,
    with_moves,
)
from hitloom.schemas import CLICK, PAGE_VIEW
from hitloom.workspace import materialize


class FunnelStep(NamedTuple):
    """A funnel step: an event of type ``evt`` whose ``field`` equals ``value``."""

    evt: str
    field: str
    value: str

    def matches(self) -> Column:
        """Return a predicate for events that match this step."""
        return (F.col("evt") == self.evt) & (F.col(self.field) == self.value)


CHECKOUT_FUNNEL = (
    FunnelStep(PAGE_VIEW, "url", "order/cart"),
    FunnelStep(PAGE_VIEW, "url", "order/checkout"),
    FunnelStep(CLICK, "action", "submitOrder"),
    FunnelStep(PAGE_VIEW, "url", "order/done"),
)


def engagement(events: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page."""
    is_exit = F.col("to_url").isNull()
    return (
        with_moves(page_visits(events))
        .groupBy("app", "url")
        .agg(
            F.count("*").alias("views"),
            F.count_if("is_entry").alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(F.col("is_entry") & is_exit).alias("bounces"),
            F.avg("dwell_ms").alias("mean_dwell_ms"),
        )
    )


def entry_paths(events: DataFrame, depth: int = 4, limit: int = 20) -> DataFrame:
    """Return each app's most common session entry paths, up to ``depth`` pages long."""
    paths = (
        session_entry_paths(page_visits(events), depth)
        .groupBy("app", "path")
        .agg(F.count("*").alias("sessions"))
    )
    ranked = top_n_per_group(paths, ["app"], [F.desc("sessions"), "path"], limit)
    return ranked.select("app", "position", "path", "sessions")


def attributed_clicks(events: DataFrame, max_delay: int = SESSION_GAP) -> DataFrame:
    """Return every click, attributed to the visitor's last page view if it was less than ``max_delay`` earlier.

    This as-of join is implemented as a running maximum to avoid a range join between views and clicks.
    """
    interactions = get_visitor_events(
        events.filter(is_click() | (is_view() & all_non_empty("url")))
    ).select(
        *VISITOR,
        "ts",
        "msg_id",
        is_click().alias("is_click"),
        F.when(is_click(), F.col("action")).otherwise(F.col("url")).alias("detail"),
        # Within a millisecond, views sort before clicks.
        (F.col("ts") * 2 + is_click().cast("int")).alias("moment"),
    )
    sort_keys = ["moment", "msg_id"]
    deduplicated = with_balanced_slices(interactions, *sort_keys).distinct()
    view = F.when(~F.col("is_click"), F.struct("ts", "msg_id", "detail"))
    clicks = with_preceding_aggregate(
        deduplicated, "view", F.max, view, VISITOR, sort_keys
    ).filter("is_click")
    delay = F.col("ts") - F.col("view.ts")
    return clicks.withColumn("view", F.when(delay < max_delay, F.col("view"))).select(
        "msg_id",
        "app",
        F.col("detail").alias("action"),
        F.col("view.msg_id").alias("view_msg_id"),
        F.col("view.detail").alias("page_url"),
        delay.alias("delay_ms"),
    )


def funnel(
    events: DataFrame,
    steps: Sequence[FunnelStep] = CHECKOUT_FUNNEL,
    window_ms: int = HOUR,
) -> DataFrame:
    """Count the visitors per app who reach each of the ``steps`` in order, within ``window_ms`` of the first step.

    Any attempt counts, and other events may occur between steps.
    """
    step_counts = [F.count_if(F.col("reached") > index) for index in range(len(steps))]
    return (
        _furthest_steps(events, steps, window_ms)
        .groupBy("app")
        .agg(F.array(*step_counts).alias("passed"))
        .select("app", "passed", F.posexplode("passed").alias("step", "visitors"))
        .withColumns(
            {
                "step": F.col("step") + 1,
                "conversion": F.col("visitors") / F.col("passed")[0],
            }
        )
        .drop("passed")
    )


def _furthest_steps(
    events: DataFrame, steps: Sequence[FunnelStep], window_ms: int
) -> DataFrame:
    """Return the highest step number ``reached`` by each visitor who entered the funnel.

    For each timestamp and step, only the latest start time of an attempt reaching that step is needed.
    It is computed as a running maximum over the previous step.
    """
    predicates = [step.matches() for step in steps]
    matches = (
        get_visitor_events(events.filter(reduce(or_, predicates)))
        .groupBy(*VISITOR, "ts")
        .agg(F.array(*map(F.bool_or, predicates)).alias("is_step"))
    )
    preceding_rows = (
        Window.partitionBy(*VISITOR, "slice")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    attempts = with_lookback_slices(
        matches, "ts", window_ms, slice_width=2 * window_ms
    ).withColumn("reached", F.lit(0))
    for index in range(len(steps)):
        start = F.max("start").over(preceding_rows) if index else F.col("ts")
        reaches_step = F.col("is_step")[index] & (F.col("ts") - start <= window_ms)
        furthest_step = F.when(F.col("start").isNotNull(), index + 1).otherwise(
            F.col("reached")
        )
        attempts = attempts.withColumn("start", F.when(reaches_step, start)).withColumn(
            "reached", furthest_step
        )
    return (
        attempts.filter(F.col("reached") > 0)
        .groupBy(*VISITOR)
        .agg(F.max("reached").alias("reached"))
    )


def page_sets(
    events: DataFrame, min_support_pct: int = 2, min_baskets: int = 2, max_size: int = 3
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` co-viewed pages, with their support and lift.

    A basket is the set of pages one visitor viewed in one app. Infrequent pages are pruned before
    baskets are built, which bounds basket size by the number of frequent pages, and mining only
    extends itemsets that are already frequent.
    """
    views = events.filter(is_view() & all_non_empty(*VISITOR, "url"))
    visitor_pages = materialize(views.select(*VISITOR, "url").distinct(), "baskets")
    total_baskets = visitor_pages.select(*VISITOR).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support_pct / 100))
    frequent_pages = materialize(
        visitor_pages.groupBy("url").count().filter(F.col("count") >= min_count),
        "frequent-pages",
    )
    basket = F.collect_list(F.when(F.col("count").isNotNull(), F.col("url")))
    pages_with_counts = salted_lookup_join(
        visitor_pages, frequent_pages, ["url"], "count", "left"
    )
    baskets = pages_with_counts.groupBy(*VISITOR).agg(F.array(basket).alias("sequence"))
    # Unlike FP-growth, PrefixSpan can cap the pattern length. Subtracting 0.5 guards against floating-point error.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(total_baskets, min_count),
        maxPatternLength=max_size,
    )
    itemset_pages = (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(
            F.array_sort(F.flatten("sequence")).alias("urls"),
            F.col("freq").alias("baskets"),
        )
        .filter((F.size("urls") > 1) & (F.col("baskets") >= min_count))
        .withColumn("url", F.explode("urls"))
    )
    support = F.col("baskets") / total_baskets
    return (
        lookup_join(itemset_pages, frequent_pages, ["url"])
        .groupBy("urls", "baskets")
        .agg(
            support.alias("support"),
            (support / F.product(F.col("count") / total_baskets)).alias("lift"),
        )
    )
