"""Ranks, shares and exact quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.clock import floor_to
from hitloom.functions.text import column
from hitloom.operators.joins import lookup_join
from hitloom.operators.ordered import with_preceding_aggregate


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark applies the ``row_number`` limit in each map task before the shuffle, so the reducer
    receives at most ``limit`` rows per group from each map task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def collect_in_position_order(value_col: str) -> Column:
    """Collect ``value_col`` from the output of ``top_n_per_group`` into an array ordered by ``position``."""
    return F.sort_array(F.collect_list(F.struct("position", value_col)))[value_col]


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Aggregate per-value counts into the most frequent non-null value.

    Ties go to the smallest value. Unlike ``mode``, this buffers one candidate per group, not all values.
    """
    value = column(value)
    candidate = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def with_group_total(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Add each group's sum of ``value_col`` as ``total``, without shuffling the whole group to one task."""
    if not keys:
        return df.withColumn("total", df.agg(F.sum(value_col)).scalar())
    return _join_totals(df, df, value_col, keys)


def with_rank_range(
    histogram: DataFrame, keys: Sequence[str], value_col: str, slice_width: int
) -> DataFrame:
    """Given a ``count`` per ``value_col``, add the group's count of smaller values (``below``) and its ``total``."""
    sliced = histogram.withColumn("slice", floor_to(value_col, slice_width))
    ranked = with_preceding_aggregate(
        sliced, "below", F.sum, F.col("count"), keys, [value_col]
    )
    return _join_totals(ranked.fillna({"below": 0}), histogram, "count", keys)


def _join_totals(
    df: DataFrame, source_df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(
        df, source_df.groupBy(*keys).agg(F.sum(value_col).alias("total")), keys
    )


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Aggregate ``with_rank_range`` output into exact nearest-rank percentiles, named by the keys of ``percents``."""
    scaled_cumulative_count = (F.col("below") + F.col("count")) * 100
    return [
        F.min(
            F.when(
                scaled_cumulative_count >= F.col("total") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
