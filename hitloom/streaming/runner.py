"""Start streaming queries with this library's defaults."""

import json
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitloom.filesystem import HadoopDirectory
from hitloom.workspace import is_local

# Each default applies only if the key is not already set on the Spark session.
_DEFAULTS = {
    # Use RocksDB so that state can spill to disk, with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to reduce skew from high-volume visitors.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_STARTING = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    emits_on_watermark: bool = True,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    If ``every`` is set, such as ``"1 minute"``, the query triggers at that interval until it is
    stopped. Otherwise it processes the available data and terminates. If the query emits nothing when
    only the watermark advances, pass ``emits_on_watermark=False`` to skip no-data micro-batches.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = _DEFAULTS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower()
    }
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STARTING, _session_defaults(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def committed_watermark(query: StreamingQuery) -> int:
    """Return the watermark of this run's last completed micro-batch in epoch milliseconds, or 0 if there is none."""
    watermarks = [
        progress.eventTime.get("watermark") for progress in query.recentProgress
    ]
    return max(
        (
            round(datetime.fromisoformat(ts).timestamp() * 1000)
            for ts in watermarks
            if ts
        ),
        default=0,
    )


def get_or_pin_setting(
    spark: SparkSession, checkpoint: str, name: str, setting: dict
) -> dict:
    """Save the setting in the checkpoint on first use, and return the saved value deserialized from JSON."""
    checkpoint_dir = HadoopDirectory(spark, checkpoint)
    file_name = f"{name}.json"
    checkpoint_dir.publish(file_name, json.dumps(setting))
    return json.loads(checkpoint_dir.read_text(file_name))


def with_shared_shuffle(df: DataFrame) -> DataFrame:
    """Add a reusable shuffle so that a stream with several branches reads its source only once.

    A streaming DataFrame can't be cached, but Spark reuses an exchange that is identical across branches.
    Packing each row into one value stops Catalyst from pushing branch-specific filters below the shuffle.
    """
    return (
        df.select(F.array(F.struct("*")).alias("packed"))
        .repartition("packed")
        .select(F.inline("packed"))
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the settings it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
