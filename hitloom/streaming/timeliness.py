"""Watermark helpers that bound out-of-orderness, so live views can evict old state without data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import HOUR, format_interval, is_near_arrival

CLOCK_TOLERANCE = HOUR


def max_out_of_orderness(tolerance: int) -> int:
    """Return a watermark delay that never drops a row whose event time is within ``tolerance`` of its arrival.

    An earlier row's event time is at most ``tolerance`` ahead of the current time, and a new row's is at most
    ``tolerance`` behind it. Spark also drops rows exactly at the watermark, hence the extra millisecond.
    """
    return 2 * tolerance + 1


def filter_and_watermark(
    df: DataFrame, millis_col: str, tolerance: int, delay: int | None = None
) -> DataFrame:
    """Keep rows whose event time is within ``tolerance`` of their arrival, and add a watermarked ``event_time``."""
    valid_df = df.filter(is_near_arrival(millis_col, tolerance)).withColumn(
        "event_time", F.timestamp_millis(millis_col)
    )
    return valid_df.withWatermark(
        "event_time",
        format_interval(max_out_of_orderness(tolerance) if delay is None else delay),
    )


def count_arrivals(df: DataFrame, *keys: str) -> DataFrame:
    """Compute a running ``count`` per key for update mode, with ``is_new`` true in the key's first micro-batch.

    ``dropDuplicates`` shuffles every duplicate of a key to one task, while an aggregation combines them
    map-side first. ``current_timestamp`` is constant within a micro-batch, even on replay.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped_df.groupBy(*keys).agg(
        F.count("*").alias("count"), is_new.alias("is_new")
    )
