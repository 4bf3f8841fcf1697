"""Tests that sketch-based and sampled estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hitloom.functions import http
from hitloom.functions.clock import DAY, SITE_ZONE
from hitloom.operators.events import get_visitor_events
from hitloom.plans import estimates, queries
from hitloom.sources.tables import read_table
from tests.compare import collect_rows
from tests.samples import NOON


@pytest.fixture(scope="module")
def events(spark, awkward_dir):
    """Return the edge-case events plus three apps whose visitor cardinality far exceeds the sketch capacity."""
    row_id = F.col("id")
    synthetic_df = spark.range(300_000).select(
        (row_id + 10**13).alias("msg_id"),
        F.concat(F.lit("app-"), row_id % 3).alias("app"),
        F.concat(F.lit("v"), F.pmod(F.hash(row_id), F.lit(150_000))).alias("uid"),
        (NOON + row_id % 10 * DAY).cast("string").alias("ts"),
    )
    return read_table(spark, awkward_dir, "tracked_events").unionByName(
        synthetic_df, allowMissingColumns=True
    )


def test_unique_visitors_are_within_five_percent(events):
    expected = defaultdict(list)
    for app, uid, day in (
        get_visitor_events(events).select("app", "uid", SITE_ZONE.day("ts")).collect()
    ):
        for period in [
            ("day", day),
            ("week", day.fromordinal(day.toordinal() - day.weekday())),
            ("all", None),
        ]:
            expected[app, *period].append(uid)
    actual = estimates.unique_visitors(
        estimates.daily_visitor_sketches(events)
    ).collect()
    assert {row[:3]: row.events for row in actual} == {
        key: len(uids) for key, uids in expected.items()
    }
    exact_counts = {key: len(set(uids)) for key, uids in expected.items()}
    assert {row[:3]: row.visitors for row in actual} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_unique_visitors_are_unaffected_by_duplicates_and_partitioning(events):
    def estimate_visitors(df):
        return collect_rows(
            estimates.unique_visitors(estimates.daily_visitor_sketches(df)).drop(
                "events"
            )
        )

    assert estimate_visitors(events.coalesce(1)) == estimate_visitors(
        events.union(events).repartition(7)
    )


def test_overlaps_are_within_six_percent_of_the_union(events):
    audiences = defaultdict(set)
    for app, uid in collect_rows(
        events.filter("app <> '' AND uid <> ''"), "app", "uid"
    ):
        audiences[app].add(uid)
    actual = {row[:2]: row for row in estimates.audience_overlap(events).collect()}
    assert sorted(actual) == list(combinations(sorted(audiences), 2))
    for (app_a, app_b), row in actual.items():
        union = len(audiences[app_a] | audiences[app_b])
        intersection = len(audiences[app_a] & audiences[app_b])
        assert 0 <= row.shared <= row.either
        assert (
            max(abs(row.either - union), abs(row.shared - intersection)) <= 0.06 * union
        )


def test_heavy_hitter_clients_match_exact_counts(spark, data_dir):
    records = read_table(spark, data_dir, "access_records")
    long_tail_df = spark.range(5_000).select(
        F.col("id").cast("string").alias("remote_addr")
    )
    records = records.unionByName(long_tail_df, allowMissingColumns=True).repartition(5)
    counts = Counter(
        client for (client,) in records.select(http.client()).collect() if client
    )
    expected = {
        (client, count, counts.total())
        for client, count in counts.items()
        if count * 200 >= counts.total()
    }
    assert (
        expected
        and set(collect_rows(estimates.heavy_hitter_clients(records))) == expected
    )


def test_response_size_quantiles_are_within_rank_error_bound(spark):
    sizes = sorted(i * i % 1_000_003 for i in range(1, 100_000))
    records = spark.range(100_000).select(
        F.lit(NOON).alias("time_local"),
        F.lit("200").alias("status"),
        (F.col("id") * F.col("id") % 1_000_003).cast("string").alias("body_bytes_sent"),
    )
    edge_cases = [
        (NOON, "200", "-"),
        (NOON, "20", "5"),
        (None, "200", "5"),
        (NOON, "404", "9" * 12),
    ]
    records = records.union(spark.createDataFrame(edge_cases, records.columns))
    row_2xx, row_4xx = (
        estimates.response_size_quantiles(records).orderBy("status_class").collect()
    )
    assert row_4xx[1:] == (4, 1, *[10**12 - 1] * 4)
    assert (row_2xx.responses, row_2xx.max_bytes) == (len(sizes), sizes[-1])
    for quantile, estimate in [
        (0.5, row_2xx.p50_bytes),
        (0.95, row_2xx.p95_bytes),
        (0.99, row_2xx.p99_bytes),
    ]:
        assert bisect_left(sizes, estimate) < bisect_right(sizes, estimate)
        assert (
            abs(bisect_right(sizes, estimate) - quantile * len(sizes))
            <= len(sizes) / 1000
        )


def test_sampling_is_deterministic_per_visitor_and_keeps_all_their_events(events):
    all_counts = dict(events.filter("uid <> ''").groupBy("uid").count().collect())
    sampled_counts = dict(
        estimates.sample_visitors(events).groupBy("uid").count().collect()
    )
    assert sampled_counts.items() <= all_counts.items()
    assert abs(len(sampled_counts) - len(all_counts) / 10) <= 1.5 * math.sqrt(
        len(all_counts)
    )
    subset_df = events.filter("app = 'app-1'")
    assert set(collect_rows(estimates.sample_visitors(subset_df), "uid")) == {
        row for row in collect_rows(subset_df, "uid") if row[0] in sampled_counts
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_unique_visitors,
        queries.approx_audience_overlap,
        queries.approx_heavy_clients,
        queries.approx_response_size_quantiles,
        queries.page_rank,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
