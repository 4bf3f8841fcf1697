"""Write a corpus as raw token ids with a minimal perfect hash index, and read documents back by key.

See ``token_files`` for the file format and for reading single documents without Spark.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.filesystem import HadoopDirectory
from hitloom.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    groups,
    lots,
    slice_by_size,
)
from hitloom.llm.corpus import text_hash, select_texts
from hitloom.llm.token_files import (
    KEY_PREFIXES,
    INDEX_RECORD_DTYPE,
    SETTINGS_FILE,
    TokenFiles,
    find_records,
)
from hitloom.llm.tokenization import ID_TYPE, Encoder
from hitloom.operators.ordered import with_preceding_aggregate
from hitloom.workspace import materialize, shuffle_partitions

_LOCATION_COLUMNS = ("start", "shard", "offset", "n_tokens")


class TokenStore:
    """A fully written token store at ``path``, on a filesystem shared by all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.files = TokenFiles.open(HadoopDirectory(spark, path).uri)

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        keys_per_part: int = 1_000_000,
    ) -> "TokenStore":
        """Tokenize each row's ``text`` and write the ids in ascending ``doc_id`` order to a new or empty directory.

        Token ids take two bytes if the vocabulary fits, otherwise four. Each shuffle partition becomes a
        shard. The index has at least as many partitions, each with up to roughly ``keys_per_part`` keys.

        A null or empty text is stored as just the EOS token, and long texts are not truncated. Null ids
        sort first. Rows with duplicate ids are all stored in a deterministic order and distinguished by
        ``occurrence``. Other columns are ignored, and empty input produces an empty store.
        """
        spark = documents.sparkSession
        directory = HadoopDirectory(spark, path)
        if directory.names("."):
            raise FileExistsError(f"{path} is not empty")
        files = TokenFiles(
            directory.uri, "<u2" if encoder.largest_id < 1 << 16 else "<u4", parts=0
        )

        # Include the input partition id so duplicates of one row can be spread across shards.
        sort_columns = ("doc_id", "text_hash", "origin")
        texts = select_texts(
            documents, text_hash(), F.spark_partition_id().alias("origin")
        )
        shards = texts.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        locations = shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
            partial(_write_shard, files, encoder),
            "doc_id long, shard long, offset long, n_tokens long",
        )
        _with_start_and_occurrence(
            materialize(locations, "shard-contents")
        ).write.parquet(f"{path}/contents")

        manifest = spark.read.parquet(f"{path}/contents")
        files = replace(
            files,
            parts=max(
                shuffle_partitions(spark), math.ceil(manifest.count() / keys_per_part)
            ),
        )
        all_partitions = spark.range(files.parts).toDF("part").groupBy("part")
        cogrouped = all_partitions.cogroup(
            _with_hash_partition(manifest, files.parts).groupBy("part")
        )
        indexed = cogrouped.applyInArrow(
            lambda partition, keys: _write_index(files, partition, keys), "part long"
        )
        indexed.write.format("noop").mode("append").save()
        directory.publish(
            SETTINGS_FILE, json.dumps({"id_type": files.id_type, "parts": files.parts})
        )
        return cls(spark, path)

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` and ``occurrence`` of every stored document."""
        return self._spark.read.parquet(f"{self._path}/contents").select(
            "doc_id", "occurrence"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up (``doc_id``, ``occurrence``) keys in the index and read the matching documents.

        Adds ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` encoded as
        little-endian unsigned 32-bit integers. Keys not found in the store are dropped.
        """
        key_schema = "doc_id long, occurrence long"
        lookup_keys = _with_hash_partition(
            keys.select(F.col("doc_id").cast("long"), F.col("occurrence").cast("long")),
            self.files.parts,
        )
        locations = (
            lookup_keys.hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                partial(_locate_documents, self.files),
                ", ".join(
                    [key_schema, *(f"{name} long" for name in _LOCATION_COLUMNS)]
                ),
            )
        )
        # These rows are tiny compared with the reads they trigger, so Spark must not coalesce their partitions.
        return (
            locations.repartition(
                shuffle_partitions(self._spark), "shard", F.shiftright("offset", 20)
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(_read_documents, self.files),
                f"{key_schema}, start long, n_tokens long, ids binary",
            )
        )


def _with_start_and_occurrence(locations: DataFrame) -> DataFrame:
    manifest = locations.withColumn("slice", F.col("shard"))
    manifest = with_preceding_aggregate(
        manifest, "start", F.sum, F.col("n_tokens"), [], ["offset"]
    )
    manifest = with_preceding_aggregate(
        manifest, "occurrence", F.sum, F.lit(1), ["doc_id"], ["offset"]
    )
    return manifest.fillna({"start": 0, "occurrence": 0}).select(
        "doc_id", "occurrence", *_LOCATION_COLUMNS
    )


def _with_hash_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    key = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "occurrence"
    )
    hashes = {
        name: F.xxhash64(F.concat(F.lit(prefix), key))
        for name, prefix in KEY_PREFIXES.items()
    }
    return keys.withColumns(hashes).withColumn(
        "part", F.pmod("route", F.lit(num_partitions))
    )


def _write_shard(
    files: TokenFiles, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in groups(batches, "shard"):
        with files.writer("ids", shard_id) as stream:
            tokens_written = 0
            for batch in lots(shard_batches):
                token_ids, offsets = encoder.encode(batch["text"])
                stream.write(token_ids.astype(files.id_type))
                locations = {
                    "shard": np.full(len(batch), shard_id),
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **locations,
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)


def _write_index(files: TokenFiles, partition: pa.Table, keys: pa.Table) -> pa.Table:
    records = np.zeros(len(keys), INDEX_RECORD_DTYPE)
    for field in INDEX_RECORD_DTYPE.names:
        records[field] = keys[field].to_numpy()
    files.write_index(partition["part"][0].as_py(), keys["route"].to_numpy(), records)
    return partition


def _locate_documents(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, key_batches in groups(batches, "part"):
        with files.reader("index", partition_id) as stream:
            index = stream.read()
        for keys in key_batches:
            matched_indices, records = find_records(
                index, keys["route"].to_numpy(), keys["fingerprint"].to_numpy()
            )
            matched_keys = {
                name: keys[name].take(matched_indices)
                for name in ("doc_id", "occurrence")
            }
            yield pa.record_batch(
                matched_keys
                | {name: records[name].astype(np.int64) for name in _LOCATION_COLUMNS}
            )


def _read_documents(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, location_batches in groups(batches, "shard"):
        with files.reader("ids", shard_id) as stream:
            for locations in location_batches:
                offsets, sizes = (
                    locations["offset"].to_numpy(),
                    locations["n_tokens"].to_numpy(),
                )
                for row_slice in slice_by_size(sizes * ID_TYPE.itemsize):
                    token_ids = files.read_ids(
                        stream, offsets[row_slice], sizes[row_slice]
                    ).astype(ID_TYPE)
                    documents = locations[row_slice].drop_columns(["shard", "offset"])
                    yield documents.append_column(
                        "ids",
                        to_binary_array(token_ids, sizes_to_offsets(sizes[row_slice])),
                    )
