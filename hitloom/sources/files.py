"""Read text and JSON Lines files as feeds with one message per line.

Lines have no message ID or shard, so both are null. The file's modification time is used as the
arrival time of its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.operators.parsing import (
    drop_rejected,
    fail_on_rejects,
    parse_event_messages,
    parse_log_messages,
)
from hitloom.sources.tables import file_stream


def read_lines(spark: SparkSession, path: str, column: str = "log") -> DataFrame:
    """Read every line of the UTF-8 files under ``path``, including empty lines."""
    return text_to_feed(spark.read.text(path), column)


def stream_lines(
    spark: SparkSession,
    path: str,
    column: str = "log",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from files as they arrive in a directory."""
    return text_to_feed(file_stream(spark, files_per_batch).text(path), column)


def text_to_feed(text_df: DataFrame, column: str) -> DataFrame:
    """Map rows from Spark's text source to the feed schema, with the line in ``column``."""
    return text_df.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(None).cast("int").alias("shard"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias(column),
    )


def read_log_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read structured logs from JSON Lines files. Fail on malformed lines if ``strict``, otherwise skip them."""
    return _handle_malformed(
        parse_log_messages(read_lines(spark, path, "payload")), strict
    )


def read_event_records(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read events from JSON Lines files. Fail on malformed lines if ``strict``, otherwise skip them."""
    return _handle_malformed(
        parse_event_messages(read_lines(spark, path, "payload")), strict
    )


def _handle_malformed(parsed_df: DataFrame, strict: bool) -> DataFrame:
    return fail_on_rejects(parsed_df, "payload") if strict else drop_rejected(parsed_df)
