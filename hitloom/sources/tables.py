"""Read feeds stored as Parquet tables, each in a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hitloom.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table as a stream. Existing data arrives in a single micro-batch."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a directory, oldest first."""
    reader = file_stream(spark, files_per_batch).schema(schema)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"\.parquet\Z", ".{parquet}", path))


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader limited to ``files_per_batch`` new files per micro-batch, or unlimited if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
