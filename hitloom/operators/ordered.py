"""Order-dependent computations that stay parallel when keys are heavily skewed.

A window partitioned by key sorts all rows of that key in one task. These operators instead use a
``slice`` column, which splits the sort order into contiguous ranges with increasing ids. They process
each ``(key, slice)`` independently and combine only one or two rows per slice to propagate results
across slice boundaries. The results match a plain window regardless of where the boundaries fall.

If a key has at most one row per millisecond, any fixed time interval gives a slice of bounded size.
Otherwise, ``with_balanced_slices`` derives the boundaries from the data.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import floor_to
from hitloom.workspace import materialize, shuffle_partitions

_SLICES_PER_CORE = 16
_MAX_SLICES = 10_000
_BOUNDARY_SAMPLE_FRACTION = 0.05


def with_balanced_slices(df: DataFrame, order_col: str, tiebreak_col: str) -> DataFrame:
    """Add a ``slice`` column that splits rows, ordered by two integer columns, into ranges of similar size.

    The boundaries are quantiles of ``order_col``, so bursts get narrower slices. A hot value that fills
    a whole slice, such as the timestamp of an endlessly retried event, is split by ``tiebreak_col``.
    Computing the boundaries scans ``df``, so call this before any shuffle.
    """
    num_slices = _slice_count(df.sparkSession)
    # The sample only determines the boundaries; every row gets a slice.
    sample = (
        df.select(order_col, tiebreak_col)
        .sample(_BOUNDARY_SAMPLE_FRACTION, seed=0)
        .coalesce(num_slices)
    )

    def compute_quantiles(sample_df: DataFrame, name: str) -> list[float]:
        return sample_df.approxQuantile(
            name, [i / num_slices for i in range(1, num_slices)], 1 / (4 * num_slices)
        )

    boundaries = compute_quantiles(sample, order_col)
    hot_values = [value for value, count in Counter(boundaries).items() if count > 1]
    is_hot = F.col(order_col).isin(hot_values)
    df = _with_bucket(
        df, "_coarse", order_col, boundaries + [value + 1 for value in hot_values]
    )
    df = _with_bucket(
        df,
        "_fine",
        tiebreak_col,
        compute_quantiles(sample.filter(is_hot), tiebreak_col) if hot_values else [],
    )
    slice_id = F.col("_coarse") * num_slices + F.when(is_hot, F.col("_fine")).otherwise(
        0
    )
    return df.withColumn("slice", slice_id.cast("bigint")).drop("_coarse", "_fine")


def _slice_count(spark: SparkSession) -> int:
    return min(
        max(
            shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism * _SLICES_PER_CORE,
        ),
        _MAX_SLICES,
    )


def _with_bucket(
    df: DataFrame, output_col: str, input_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add a bucket index: the number of distinct ``boundaries`` at or below ``input_col``."""
    if not boundaries:
        return df.withColumn(output_col, F.lit(0))
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)


def with_lag_and_lead(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the lag and lead of ``value`` within each key as ``previous`` and ``next``.

    ``value`` must not be null, and ``order_by`` must be unique within each key.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    windowed = sliced.withColumns(
        {
            "previous": F.lag(value).over(slice_window),
            "next": F.lead(value).over(slice_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_rows = windowed.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(key_window)),
            "next": F.coalesce("next", F.lead(value).over(key_window)),
        }
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows)


def with_preceding_aggregate(
    sliced: DataFrame,
    output_col: str,
    aggregate: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the ``aggregate`` of ``value`` over all preceding rows with the same key; null if there are none.

    ``aggregate`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``. Each slice
    gets the aggregate of earlier slices as an extra row, which sorts first because its sort columns are null.
    """
    values_df = sliced.withColumn("_value", value)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding_frame)
    )
    slice_prefixes = (
        values_df.groupBy(*keys, "slice")
        .agg(aggregate("_value").alias("_value"))
        .withColumn("_value", aggregate("_value").over(preceding_slices))
        .filter(F.col("_value").isNotNull())
    )
    preceding_rows = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        values_df.unionByName(slice_prefixes, allowMissingColumns=True)
        .withColumn(output_col, aggregate("_value").over(preceding_rows))
        .filter(F.col(order_by[0]).isNotNull())
        .drop("_value")
    )


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a per-key exclusive prefix sum for each entry in ``sums``, in any sort order. No ``slice`` is required.

    A distributed sort assigns increasing row ids, which are then used for slicing. They are materialized
    immediately so that a recomputed task can't assign different ones. The sort scans ``df`` twice.
    """
    indexed = materialize(
        df.orderBy(*keys, *order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        ),
        "sorted",
    )
    sliced = indexed.withColumn("slice", F.shiftright("_place", 20))
    for name, value in sums.items():
        sliced = with_preceding_aggregate(
            sliced, name, F.sum, value, keys, ["_place"]
        ).fillna({name: 0})
    return sliced.drop("_place", "slice")


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by ``order_by``."""
    return with_prefix_sums(df, {output_col: F.lit(1)}, keys, order_by).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_lookback_slices(
    df: DataFrame, time_col: str, lookback: int, slice_width: int
) -> DataFrame:
    """Add a time-based ``slice``, replicating rows near the end of each slice into the next with ``is_copy`` set.

    A window over ``(key, slice)`` then covers the full ``lookback`` interval before each row that is
    not a copy.
    """
    first_slice = floor_to(time_col, slice_width)
    last_slice = floor_to(F.col(time_col) + lookback, slice_width)
    sliced = df.withColumn(
        "slice", F.explode(F.sequence(first_slice, last_slice, F.lit(slice_width)))
    )
    return sliced.withColumn("is_copy", F.col("slice") != first_slice)
