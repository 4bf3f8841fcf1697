"""Build training sequences by power-of-two decomposition (Pouransari et al., *Dataset Decomposition*, 2024).

A document of 2,565 tokens is split into sequences of 2,048, 512, 4 and 1. Sequences are bucketed by
length and each batch comes from one bucket, so no padding is needed and no sequence spans documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.llm.batches import sizes_to_offsets, to_binary_array, lots
from hitloom.llm.corpus import select_texts
from hitloom.llm.tokenization import Encoder
from hitloom.operators.joins import map_lookup
from hitloom.workspace import materialize

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, writer long, serial long"
# The offsets take about 300 bytes per writer task.
_MAX_BROADCAST_WRITERS = 1_000_000


def pack_sequences(
    documents: DataFrame,
    encoder: Encoder,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into one row per sequence. Each token is in exactly one sequence.

    A sequence holds ``length`` of its document's ``doc_tokens`` tokens from offset ``start``, stored in
    ``ids`` as little-endian uint32 values. ``sequence_id`` is contiguous and 0-based, ordered by bucket
    (longest first) and then by input order. ``batch`` is 0-based within each bucket, and every batch
    except a bucket's last holds exactly ``batch_tokens`` tokens.

    A null or empty text produces one sequence containing the EOS id, and long texts are not truncated.
    Duplicate rows produce the same sequences with new sequence ids. A null ``doc_id`` is preserved, other
    columns are ignored, and empty input returns no rows. Token ids are written once and never shuffled.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    lengths = max_length >> np.arange(max_length.bit_length())
    sequences = materialize(
        select_texts(documents).mapInArrow(
            partial(_split_into_sequences, encoder, lengths), _SEQUENCE_SCHEMA
        ),
        "sequences",
    )

    length = F.col("length")
    bucket_stats = (
        sequences.groupBy(length).agg(F.count("*"), F.max("writer")).collect()
    )
    bucket_offsets = {
        bucket_length: sum(
            size
            for other_length, size, _ in bucket_stats
            if other_length > bucket_length
        )
        for bucket_length in lengths.tolist()
    }

    # Each window partition has only one row per task that wrote to the bucket.
    writer_offset = F.sum("count").over(
        Window.partitionBy(length).orderBy("writer")
    ) - F.col("count")
    counts = (
        sequences.groupBy(length, "writer").count().withColumn("earlier", writer_offset)
    )
    offsets_by_writer = counts.groupBy("writer").agg(
        F.map_from_entries(F.collect_list(F.struct(length, "earlier")))
    )
    offsets_by_writer = offsets_by_writer.toDF("writer", "earlier")
    if all(
        max_writer_id < _MAX_BROADCAST_WRITERS for *_, max_writer_id in bucket_stats
    ):
        offsets_by_writer = F.broadcast(offsets_by_writer)

    index_in_bucket = F.col("earlier")[length] + F.col("serial")
    sequence_id = (
        map_lookup(length, bucket_offsets, "map<bigint, bigint>") + index_in_bucket
    )
    batch_id = F.call_function("div", index_in_bucket * length, F.lit(batch_tokens))
    return sequences.join(offsets_by_writer, "writer").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        batch_id.alias("batch"),
        "ids",
    )


def _split_into_sequences(
    encoder: Encoder, lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents by the binary decomposition of their token count, and number this task's sequences per bucket."""
    running_counts = np.zeros(len(lengths), np.int64)
    for chunk in lots(batches):
        token_ids, doc_offsets = encoder.encode(chunk["text"])
        doc_sizes = np.diff(doc_offsets)
        counts = doc_sizes[:, None] // lengths
        counts[:, 1:] %= 2
        flat_idx = np.repeat(np.arange(counts.size), counts.ravel())
        doc_idx, bucket_idx = np.divmod(flat_idx, len(lengths))
        sequence_offsets = sizes_to_offsets(lengths[bucket_idx])
        preceding_counts = (running_counts + counts.cumsum(axis=0) - counts).ravel()
        local_ids = (
            preceding_counts[flat_idx]
            + np.arange(len(flat_idx))
            - sizes_to_offsets(counts.ravel())[flat_idx]
        )
        running_counts += counts.sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": sequence_offsets[:-1] - doc_offsets[doc_idx],
                "length": lengths[bucket_idx],
                "doc_tokens": doc_sizes[doc_idx],
                "ids": to_binary_array(token_ids, sequence_offsets),
                "writer": np.full(len(flat_idx), TaskContext.get().partitionId()),
                "serial": local_ids,
            }
        )
