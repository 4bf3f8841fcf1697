"""Tests that the sliced operators match standard window functions and split hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitloom.operators import ordered
from hitloom.operators.joins import lookup_join
from tests.compare import collect_rows

ORDER = ["time", "id"]


def unsliced_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: a third of the rows share one key and timestamp, and another third fall in a short burst."""
    rng = random.Random(0)
    time_generators = [
        lambda: 5_000,
        lambda: rng.randrange(9_000, 9_200),
        lambda: rng.randrange(-(10**6), 10**6),
    ]
    data = [
        (
            "hot" if n % 3 < 2 else rng.choice(["hot", "a", None]),
            time_generators[n % 3](),
            n,
            rng.randrange(99),
        )
        for n in range(30_000)
    ]
    return spark.createDataFrame(
        data, "key string, time bigint, id bigint, value bigint"
    )


def test_balanced_slices_are_monotonic_and_split_ties_and_bursts(rows):
    slices = [
        row.slice
        for row in ordered.with_balanced_slices(rows, *ORDER).orderBy(*ORDER).collect()
    ]
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) < len(slices) / 25


def test_lag_and_lead_match_window_functions(rows):
    actual = ordered.with_lag_and_lead(
        ordered.with_balanced_slices(rows, *ORDER), ["key"], ORDER, F.col("id")
    )
    expected = rows.select(
        "id", F.lag("id").over(unsliced_window()), F.lead("id").over(unsliced_window())
    )
    assert collect_rows(actual, "id", "previous", "next") == collect_rows(expected)


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_preceding_aggregate_matches_running_window(rows, aggregate):
    value = F.when(F.col("value") > 90, F.col("id"))
    actual = ordered.with_preceding_aggregate(
        ordered.with_balanced_slices(rows, *ORDER),
        "so_far",
        aggregate,
        value,
        ["key"],
        ORDER,
    )
    expected = rows.select(
        "id",
        aggregate(value).over(
            unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert collect_rows(actual, "id", "so_far") == collect_rows(expected)


def test_row_numbers_match_window_function(rows):
    order = [F.desc("value"), "id"]
    expected = rows.select(
        "id", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert collect_rows(
        ordered.with_row_number(rows, "number", ["key"], order), "id", "number"
    ) == collect_rows(expected)


def test_lookup_join_allows_aqe_skew_join_optimization(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id"))
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") + F.col("count")))
    )
    assert dict(joined_df.collect())[None] == 99_999 + 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
