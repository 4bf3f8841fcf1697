"""Resume a topic from another consumer's stored offsets, and reconcile the message counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.operators import parsing
from hitloom.operators.documents import EVENTS_PREFIX
from hitloom.operators.joins import map_lookup
from hitloom.schemas import EVENT_DOCUMENT
from hitloom.sinks.indices import IndexStore
from hitloom.streaming.runner import get_or_pin_setting

ShardOffsets = Mapping[int, int]


def filter_after_offsets(
    messages: DataFrame, offsets: ShardOffsets, checkpoint: str
) -> DataFrame:
    """Keep messages whose ``msg_id`` is above their shard's offset; shards without an offset are not filtered.

    The offsets are persisted with the job's checkpoint on its first start. Offsets passed on restart are ignored.
    """
    return messages.filter(
        ~_is_skipped(
            get_or_pin_setting(
                messages.sparkSession, checkpoint, "start-positions", dict(offsets)
            )
        )
    )


def reconcile_shards(
    event_messages: DataFrame,
    offsets: ShardOffsets,
    index_store: IndexStore,
    reject_store: IndexStore,
    prefix: str = EVENTS_PREFIX,
) -> DataFrame:
    """Count each shard's messages by outcome; ``documents`` and ``quarantined`` are counted from the stores."""
    parsed = parsing.parse_timed_messages(event_messages).select(
        "msg_id",
        "shard",
        _is_skipped(offsets).alias("skipped"),
        (F.col("fault") == parsing.NO_TS).alias("no_ts"),
    )
    outputs = {
        "documents": index_store.documents(prefix, EVENT_DOCUMENT),
        "quarantined": reject_store.quarantined(prefix),
    }
    indexed, quarantined = (
        df.select("msg_id", F.lit(True).alias(name)) for name, df in outputs.items()
    )
    by_message = indexed.unionByName(quarantined, allowMissingColumns=True).groupBy(
        "msg_id"
    )
    return (
        parsed.join(
            by_message.agg(*(F.count(name).alias(name) for name in outputs)),
            "msg_id",
            "left",
        )
        .groupBy("shard", _shard_offset(offsets).alias("start_position"))
        .agg(
            F.max("msg_id").alias("end_position"),
            F.count_if("skipped").alias("skipped"),
            F.sum("documents").alias("documents"),
            F.count_if(F.col("no_ts") & ~F.col("skipped")).alias("no_ts"),
            F.sum("quarantined").alias("quarantined"),
        )
        .fillna(0, list(outputs))
    )


def _shard_offset(offsets: ShardOffsets) -> Column:
    return map_lookup("shard", offsets, "map<int, bigint>")


def _is_skipped(offsets: ShardOffsets) -> Column:
    return (F.col("msg_id") <= _shard_offset(offsets)).eqNullSafe(True)
