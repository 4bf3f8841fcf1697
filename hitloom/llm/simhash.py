"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index generates candidate pairs that share bytes, and the Hamming distance is computed only for
pairs with at least that many matching bytes.

A single-byte posting list would hold 1/256 of the corpus and make the search quadratic. The lists
are therefore pre-intersected: each key combines several byte positions, chosen so that any ``d``
differing bytes leave at least one key unchanged. The search has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import sizes_to_offsets, hash_values, lots
from hitloom.llm.corpus import apply_decisions, text_hash, select_texts
from hitloom.operators.components import connected_components
from hitloom.operators.joins import lookup_join, salted_lookup_join
from hitloom.operators.union_find import collapse
from hitloom.workspace import materialize

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_bytes: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, 64-bit ``fingerprint`` and near-duplicate group.

    Edges join fingerprints within Hamming distance ``max_distance``, and each connected component is a group.
    ``component_id`` is its smallest ``doc_id``, and ``root`` its smallest fingerprint. ``key_bytes`` and
    ``tile_size`` tune the search (see ``build_fingerprint_edges``) and never change the result.

    A null, empty or blank text has fingerprint 0, which is matched like any other. Long texts are not
    truncated, and a tied bit is set to 0. Duplicate rows share a group. Null ids are skipped in the minimum,
    so ``component_id`` is null only if all ids in the group are null. Other columns are ignored, and
    empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = select_texts(documents, text_hash()).mapInArrow(
        partial(_fingerprint_batches, shingle_words), schema
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct")

    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, key_bytes, tile_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_lookup = lookup_join(with_roots.drop("first_id"), components, ["root"])
    return salted_lookup_join(
        fingerprints,
        component_lookup,
        ["fingerprint"],
        "copies",
        sizes=distinct_fingerprints,
    ).drop("copies")


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group, returning it once even if its row is duplicated."""
    min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    representatives = (
        groups.groupBy("root")
        .agg(min_key.alias("first"))
        .select("first.doc_id", "first.text_hash")
    )
    return apply_decisions(documents, representatives, F.lit(1))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, key_bytes: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the full near-duplicate graph.

    An index key has up to ``key_bytes`` bytes; longer keys give more but shorter posting lists. A list longer
    than ``tile_size`` is hash-partitioned into tiles, and each pair of tiles is searched separately. Tasks reduce
    their edges to a spanning forest, so a dense group never emits all of its pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or key_bytes < 1 or tile_size < 1:
        raise ValueError(
            "max_distance must lie between 0 and 7, and key_bytes and tile_size be positive"
        )
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in _select_key_masks(max_distance, key_bytes)
        )
    )
    postings = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "list"
        ),
    )
    list_sizes = materialize(
        postings.groupBy("list").count().where("count > 1"), "shared-lists"
    )

    num_tiles = F.ceil(F.col("count") / tile_size)
    tile = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    other_tile = F.col("other")
    candidate_postings = salted_lookup_join(postings, list_sizes, ["list"], "count")
    tiled_postings = candidate_postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    candidate_groups = (
        tiled_postings.where((tile != other_tile) | (num_tiles == 1))
        .groupBy("list", F.least(tile, other_tile), F.greatest(tile, other_tile))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return candidate_groups.select("members").mapInPandas(
        lambda batches: collapse(_verify_candidate_pairs(max_distance, batches)),
        "node long, other long",
    )


def _select_key_masks(max_distance: int, key_bytes: int) -> list[int]:
    """Greedily select byte masks so any ``max_distance`` bytes are disjoint from one (14 for distance 3, 4-byte keys)."""
    candidates = [
        set(key)
        for key in combinations(
            range(_FINGERPRINT_BYTES), min(key_bytes, _FINGERPRINT_BYTES - max_distance)
        )
    ]
    uncovered, masks = list(combinations(range(_FINGERPRINT_BYTES), max_distance)), []
    while uncovered:
        best_key = max(candidates, key=lambda key: sum(map(key.isdisjoint, uncovered)))
        uncovered = [
            diff_positions
            for diff_positions in uncovered
            if not best_key.isdisjoint(diff_positions)
        ]
        masks.append(
            int.from_bytes(
                bytes(255 * (i in best_key) for i in range(_FINGERPRINT_BYTES)),
                signed=True,
            )
        )
    return masks


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches):
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.frombuffer(fingerprints, np.int64))
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    hashes = hash_values(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield pairs within ``max_distance`` bits, comparing members ``offset`` apart, vectorized across all lists."""
    for batch in batches:
        members = np.concatenate(batch["members"].to_list())
        sizes = batch["members"].map(len).to_numpy()
        ends = np.repeat(sizes_to_offsets(sizes)[1:], sizes)
        left = np.arange(len(members))
        for offset in range(1, sizes.max()):
            left = left[left + offset < ends[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                matching_bytes >= _FINGERPRINT_BYTES - max_distance
            )
            matches = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            if len(matches):
                yield pd.DataFrame(
                    {"node": members[matches], "other": members[matches + offset]}
                )
