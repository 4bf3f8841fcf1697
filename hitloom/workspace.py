"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitloom.filesystem import HadoopDirectory


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. On a cluster that would be a different
    disk on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and lets downstream joins
    be planned from the table's actual size instead of an estimate.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix))


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to another session of the same application, so planning uses that session's config."""
    return empty_dataframe(spark, rows.schema).union(rows)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst optimizes out of any plan."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


class IterationState:
    """Materializes loop state after each iteration and deletes the previous state."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._path = new_scratch_path(spark, prefix)
        self._folder = HadoopDirectory(spark, self._path)
        self._current = ""

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. DataFrames returned by earlier calls can no longer be read."""
        previous, self._current = self._current, self._folder.new_name("state-")
        state_df = _write_and_read(rows, f"{self._path}/{self._current}")
        self._folder.discard(previous)
        return state_df


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
