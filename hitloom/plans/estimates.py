"""Sketch- and sample-based metrics whose cost is independent of visitor or client cardinality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import SITE_ZONE, Zone
from hitloom.functions.text import all_non_empty
from hitloom.operators.events import get_timestamped_records, get_visitor_events
from hitloom.schemas import EVENT_FIELDS
from hitloom.workspace import materialize

# Log2 of the sketch sizes. Their standard errors are about 0.8% and 1.1%.
_HLL_BITS = 14
_THETA_BITS = 13
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_visitor_sketches(events: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Compute an exact ``events`` count and a mergeable HyperLogLog ``sketch`` of visitors per app and day."""
    return (
        get_visitor_events(events)
        .groupBy("app", zone.day("ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("uid", _HLL_BITS).alias("sketch"),
        )
    )


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors per day, per week (starting Monday) and overall."""
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    # An unmerged sketch uses an estimator that depends on row order. Merging each sketch with
    # itself makes the estimate deterministic for a given set of visitors.
    merged = F.hll_union(F.hll_union_agg("sketch"), F.hll_union_agg("sketch"))
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("app", "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(merged).alias("visitors"),
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the visitor union (``either``) and intersection (``shared``) for each pair of apps.

    Each app is aggregated into one Theta sketch, so the self-join produces one row per app pair
    and no visitor-level join is needed.
    """
    audiences = events.filter(all_non_empty("app", "uid")).groupBy("app")
    sketches = materialize(
        audiences.agg(F.theta_sketch_agg("uid", _THETA_BITS).alias("sketch")),
        "audiences",
    )
    app_indices = sketches.select(
        "app", F.row_number().over(Window.orderBy("app")).alias("number")
    )
    indexed_sketches = sketches.join(app_indices, "app")
    sketches_a = indexed_sketches.toDF("app_a", "sketch_a", "number_a")
    sketches_b = indexed_sketches.filter(F.col("number") > 1).toDF(
        "app_b", "sketch_b", "number_b"
    )
    preceding_indices = F.sequence(F.lit(1), F.col("number_b") - 1)
    pairs = sketches_b.withColumn("number_a", F.explode(preceding_indices)).join(
        sketches_a, "number_a"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _THETA_BITS)
    )
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        "app_a",
        "app_b",
        union_size.alias("either"),
        F.least(overlap_size, union_size).alias("shared"),
    )


def heavy_hitter_clients(records: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return clients that send at least ``1 / inverse_support`` of all requests, with their counts and the total.

    A Misra-Gries summary with ``2 * inverse_support`` counters finds all candidates, and a second pass
    computes exact counts for only those.
    """
    clients = records.select(http.client().alias("client")).filter(
        F.col("client").isNotNull()
    )
    candidates = clients.stat.freqItems(
        ["client"], support=1 / (2 * inverse_support)
    ).first()[0]
    counts = clients.groupBy(
        F.when(F.col("client").isin(candidates), F.col("client")).alias("client")
    ).count()
    return (
        counts.agg(
            F.collect_list(F.struct("client", F.col("count").alias("requests"))).alias(
                "counts"
            ),
            F.sum("count").alias("total_requests"),
        )
        .select(F.inline("counts"), "total_requests")
        .filter(
            F.col("client").isNotNull()
            & (F.col("requests") * inverse_support >= F.col("total_requests"))
        )
    )


def response_size_quantiles(records: DataFrame, zone: Zone = SITE_ZONE) -> DataFrame:
    """Estimate the p50, p95 and p99 sizes of non-empty responses per day and status class."""
    percents = (50, 95, 99)
    quantiles = F.percentile_approx(
        "size", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        get_timestamped_records(records)
        .withColumns(
            {"size": http.response_bytes(), "status_class": http.status_class()}
        )
        .filter((F.col("size") > 0) & F.col("status_class").isNotNull())
        .groupBy(zone.day("time_local").alias("day"), "status_class")
        .agg(
            F.count("*").alias("responses"),
            F.max("size").alias("max_bytes"),
            *[
                quantiles[index].alias(f"p{percent}_bytes")
                for index, percent in enumerate(percents)
            ],
        )
    )


def sample_visitors(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all events for a ``fraction`` of visitors, sampled deterministically by hashing their id with ``seed``."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "uid"), 1) / float(
        2**63
    )
    return events.filter(all_non_empty("uid") & (normalized_hash < fraction)).select(
        "msg_id", *EVENT_FIELDS
    )
