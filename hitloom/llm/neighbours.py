"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Each curve sorts the corpus and the queries by a Hilbert key (Liao, Lopez and Leutenegger, 2001). A
query's candidates are the rows in a window around it on each curve; they are merged and reranked by
exact score. The required window size depends on the data, so it is calibrated: a brute-force search on
a sample of queries provides ground truth, and the smallest window that meets the target recall is used.

An extra coordinate gives all corpus vectors the same norm, which reduces maximum inner product search
to angular search (Bachrach et al., 2014).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.llm.batches import groups
from hitloom.llm.corpus import bounded_sample
from hitloom.llm.hilbert import Curves
from hitloom.operators.joins import salted_lookup_join
from hitloom.operators.ordered import with_prefix_sums
from hitloom.operators.ranking import top_n_per_group
from hitloom.workspace import materialize, shuffle_partitions

_BLOCK_ROWS = 1024
_PAIR_SCHEMA = "probe_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    curves: int = 32,
    window: int | None = None,
    target_recall: float = 0.96,
    query_sample_size: int = 256,
    corpus_sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A row with the query's own id is excluded. Each distinct
    vector is indexed on every curve under its ``k + 1`` smallest ids, as no other id can appear in a
    result. Up to ``corpus_sample_size`` rows are sampled, only to fit the grids. ``window`` is the number
    of rows searched on each side of a query. It defaults to the smallest value that achieves
    ``target_recall`` on a sample of up to ``query_sample_size`` queries.

    Ties are broken by ascending ``vec_id``. Rows with a null id are dropped, as are vectors that are null,
    empty, zero or contain a null or non-finite value. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors are zero-padded. Other columns are ignored, and empty input returns no rows.
    """
    if (
        k < 1
        or curves < 1
        or not 0 < target_recall <= 1
        or (window is not None and window < 1)
    ):
        raise ValueError(
            "k, curves and window must be positive, and target_recall a share"
        )
    corpus_vectors = materialize(
        top_n_per_group(_clean_vectors(corpus), ["embedding"], ["vec_id"], k + 1).drop(
            "position"
        ),
        "vectors",
    )
    valid_queries = materialize(_clean_vectors(queries), "queries")
    # Deduplicate queries so that identical embeddings are searched once, as a single probe.
    distinct_queries = valid_queries.groupBy("embedding").agg(
        F.min("vec_id").alias("probe_id"), F.count("*").alias("askers")
    )
    distinct_queries = materialize(distinct_queries, "probes")
    probes = distinct_queries.select(F.col("probe_id").alias("vec_id"), "embedding")
    if corpus_vectors.isEmpty() or probes.isEmpty():
        return corpus.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    points = corpus_vectors.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True))
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    width, max_norm = points.agg(
        F.max(F.size("embedding")),
        F.sqrt(F.max(F.when(~F.col("is_probe"), squared_norm))),
    ).first()
    sample = _to_matrix(
        bounded_sample(corpus_vectors, corpus_sample_size, "vec_id").toArrow()[
            "embedding"
        ],
        width,
    )
    hilbert_curves = Curves.fit(
        _project_to_sphere(sample, np.zeros(len(sample), bool), max_norm), curves, seed
    )
    positions = _places(points, hilbert_curves, width, max_norm)

    if window is None:
        sampled_probes = bounded_sample(probes, query_sample_size, "vec_id").toArrow()
        window = _min_window_for_recall(
            positions,
            _brute_force_search(sampled_probes, corpus_vectors, width, k),
            target_recall,
        )
    pairs_by_probe = _top_k_pairs(
        _search_curves(points, positions, width, window, k + 1), k + 1
    ).groupBy("probe_id")
    neighbour_lists = pairs_by_probe.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("score"), "vec_id", "score"))
        ).alias("nearest")
    )

    query_vectors = valid_queries.withColumnRenamed("vec_id", "query_id")
    probe_results = distinct_queries.join(neighbour_lists, "probe_id")
    query_results = salted_lookup_join(
        query_vectors, probe_results, ["embedding"], "askers", sizes=distinct_queries
    )
    neighbours = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != F.col("query_id")), 1, k
    )
    ranked = query_results.select(
        "query_id", F.posexplode(neighbours).alias("place", "row")
    )
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", "row.score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _places(
    points: DataFrame, hilbert_curves: Curves, width: int, max_norm: float
) -> DataFrame:
    """Compute each point's ``place`` on each ``curve``: the count of preceding corpus rows in a range-partitioned sort."""
    schema = "vec_id long, is_probe boolean, keys array<long>"
    keyed = materialize(
        points.mapInArrow(
            partial(_compute_curve_keys, hilbert_curves, width, max_norm), schema
        ),
        "curve-keys",
    )
    entries = keyed.select(
        "vec_id", "is_probe", F.posexplode("keys").alias("curve", "key")
    )
    is_corpus_row = (~F.col("is_probe")).cast("int")
    return with_prefix_sums(
        entries, {"place": is_corpus_row}, ["curve"], ["key", "vec_id", "is_probe"]
    ).drop("key")


def _brute_force_search(
    probes: pa.Table, corpus_vectors: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours for a small set of probes."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            is_candidate = (
                probes["vec_id"].to_numpy()[:, None] != block["vec_id"].to_numpy()
            )
            yield _rerank(probes, block, is_candidate, width, k)

    return _top_k_pairs(corpus_vectors.mapInArrow(scan_partition, _PAIR_SCHEMA), k)


def _min_window_for_recall(
    positions: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the smallest window that achieves ``recall`` across all curves. The ground truth is small enough to broadcast."""
    probes = positions.filter("is_probe").select(
        F.col("vec_id").alias("probe_id"), "curve", F.col("place").alias("centre")
    )
    true_neighbours = probes.join(F.broadcast(ground_truth), "probe_id")
    pairs = positions.filter("not is_probe").join(
        F.broadcast(true_neighbours), ["vec_id", "curve"]
    )
    distance = F.greatest(
        F.col("place") - F.col("centre") + 1, F.col("centre") - F.col("place")
    )
    min_windows = (
        pairs.groupBy("probe_id", "vec_id")
        .agg(F.min(distance).alias("reach"))
        .toArrow()["reach"]
        .to_numpy()
    )
    return (
        int(np.quantile(min_windows, recall, method="higher"))
        if len(min_windows)
        else 1
    )


def _search_curves(
    points: DataFrame, positions: DataFrame, width: int, window: int, k: int
) -> DataFrame:
    """Partition the curves into blocks and search them, replicating each probe to every block its window overlaps."""
    window = max(window, k)
    position = F.col("place")
    radius = F.when(F.col("is_probe"), window).otherwise(0)
    first_block, last_block = (
        F.floor(bound / _BLOCK_ROWS)
        for bound in (F.greatest(position - radius, F.lit(0)), position + radius)
    )
    block_assignments = positions.join(points, ["vec_id", "is_probe"]).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    return (
        block_assignments.withColumn(
            "block", F.shiftleft(F.col("curve").cast("bigint"), 40) + F.col("block")
        )
        .repartition(shuffle_partitions(points.sparkSession), "block")
        .sortWithinPartitions("block", "is_probe")
        .mapInArrow(partial(_search_blocks, width, window, k), _PAIR_SCHEMA)
    )


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct pairs per probe. Each task prunes to its local top ``k`` before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("probe_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .drop("rank")
        .distinct()
    )


def _compute_curve_keys(
    hilbert_curves: Curves,
    width: int,
    max_norm: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        is_probe = block["is_probe"].to_numpy(zero_copy_only=False)
        keys = hilbert_curves.keys(
            _project_to_sphere(
                _to_matrix(block["embedding"], width), is_probe, max_norm
            )
        )
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )
        yield block.select(["vec_id", "is_probe"]).append_column("keys", key_lists)


def _search_blocks(
    width: int, window: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's corpus rows, which must be sorted first, then stream its probes against them."""
    for _, block_batches in groups(batches, "block"):
        corpus_batches = []
        for batch in _iter_blocks(block_batches):
            corpus_batches.append(batch.filter(pc.invert(batch["is_probe"])))
            probes = batch.filter(batch["is_probe"])
            corpus_vectors = pa.Table.from_batches(corpus_batches)
            if len(probes) and len(corpus_vectors):
                offsets = (
                    corpus_vectors["place"].to_numpy()
                    - probes["place"].to_numpy()[:, None]
                )
                yield _rerank(
                    probes,
                    corpus_vectors,
                    (-window <= offsets) & (offsets < window),
                    width,
                    k,
                )


def _rerank(
    probes: pa.Table,
    corpus_vectors: pa.Table,
    is_candidate: np.ndarray,
    width: int,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each probe.

    Matrix multiplication rounds differently across blocks, so it is only used to build a shortlist.
    Final scores are summed from left to right, so that a pair gets the same score in every block.
    """
    probe_matrix = _to_matrix(probes["embedding"], width)
    corpus_matrix = _to_matrix(corpus_vectors["embedding"], width)
    approx_scores = np.where(is_candidate, probe_matrix @ corpus_matrix.T, -np.inf)
    kth = max(len(corpus_matrix) - k, 0)
    error_bound = (
        1e-15 * width * np.abs(probe_matrix).sum(axis=1) * np.abs(corpus_matrix).max()
    )
    probe_idx, corpus_idx = np.nonzero(
        is_candidate
        & (
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - error_bound)[:, None]
        )
    )
    scores = np.zeros(len(probe_idx))
    for probe_coords, corpus_coords in zip(
        probe_matrix.T.copy(), corpus_matrix.T.copy()
    ):
        scores += probe_coords[probe_idx] * corpus_coords[corpus_idx]
    vec_ids = corpus_vectors["vec_id"].to_numpy()[corpus_idx]
    top_idx = np.lexsort((vec_ids, -scores, probe_idx))[
        np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx) < k
    ]
    probe_ids = probes["vec_id"].to_numpy()[probe_idx]
    return pa.record_batch(
        {
            "probe_id": probe_ids[top_idx],
            "vec_id": vec_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _project_to_sphere(
    vectors: np.ndarray, is_probe: np.ndarray, max_norm: float
) -> np.ndarray:
    scaled = (
        vectors / np.where(is_probe, np.linalg.norm(vectors, axis=1), max_norm)[:, None]
    )
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
