"""Select documents that resemble a trusted target (Xie et al., *Data Selection via Importance Resampling*, 2023).

A document's importance weight is its likelihood ratio under two bag-of-n-grams models, one fitted to
the target and one to the raw corpus. Taking the top k log weights after adding Gumbel noise samples
documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import lots, rehash_keys, split_terms, sum_segments
from hitloom.llm.corpus import text_hash, select_texts, uniform
from hitloom.operators.ordered import with_row_number
from hitloom.workspace import materialize

_MAX_BUCKETS = 1 << 22
# Normalise weights to a 128-term passage; otherwise long documents would dominate both ends of the ranking.
_PASSAGE_FEATURES = 256


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = 10_000, pseudo_count: float = 5.0
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``target`` to its probability in ``raw``.

    Both models are fitted on their full input. ``pseudo_count`` smooths the ratios of rare buckets
    towards one, so an empty target gives uniform weights.
    """
    if not 1 <= buckets <= _MAX_BUCKETS or pseudo_count <= 0:
        raise ValueError(
            f"buckets must lie between 1 and {_MAX_BUCKETS}, and pseudo_count be positive"
        )
    raw_counts = _collect_bucket_counts(raw, buckets)
    target_counts = _collect_bucket_counts(target, buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + pseudo_count) / (expected_counts + pseudo_count))


def resample(
    documents: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    tolerance: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``log_weight``, 1-based Gumbel ``rank`` and ``kept`` flag.

    The top ``k`` rows are kept. ``k`` defaults to the number of documents whose log-likelihood under the
    target model is at most ``tolerance`` nats per n-gram below that under the raw model. The sample size
    therefore tracks the amount of target-like text, and an entirely clean corpus is kept in full.

    Null, empty and blank texts have a null weight, rank last and are never kept. Long texts are not
    truncated. Ties are broken by ascending ``doc_id``, nulls first, and duplicate rows get consecutive
    ranks. The result is deterministic. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, text_hash long, n_features long, log_ratio double"
    scored = materialize(
        select_texts(documents, text_hash()).mapInArrow(
            partial(_sum_log_ratios, log_ratios), schema
        ),
        "weights",
    )
    mean_log_ratio = F.try_divide("log_ratio", "n_features")
    if k is None:
        k = scored.filter(mean_log_ratio >= -tolerance).count()
    log_weight = mean_log_ratio * F.least("n_features", F.lit(_PASSAGE_FEATURES))
    gumbel_key = F.col("log_weight") - F.log(
        -F.log(uniform("gumbel", seed, "doc_id", "text_hash"))
    )
    weights = scored.select("doc_id", "text_hash", log_weight.alias("log_weight"))
    ranked = with_row_number(
        weights, "rank", [], [gumbel_key.desc_nulls_last(), "doc_id", "text_hash"]
    )
    return ranked.withColumn(
        "kept", (F.col("rank") <= k) & F.col("log_weight").isNotNull()
    )


def _collect_bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = select_texts(documents).mapInArrow(
        partial(_count_features, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in lots(batches):
        counts += np.bincount(
            _extract_features(chunk["text"], buckets)[0], minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _sum_log_ratios(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in lots(batches):
        features, offsets = _extract_features(chunk["text"], len(log_ratios))
        sums = {
            "n_features": np.diff(offsets),
            "log_ratio": sum_segments(log_ratios[features], offsets),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"], **sums}
        )


def _extract_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each term and the bigram ending at it, plus each text's offsets into them.

    Bigrams that repeat a term share one bucket: each is rare, but together they signal keyword stuffing.
    """
    terms = split_terms(texts)
    unigrams = terms.hashes()[terms.codes]
    previous = np.concatenate([np.zeros(1, np.uint64), unigrams])
    previous[terms.bounds] = 0
    bigrams = np.where(
        previous[:-1] == unigrams, np.uint64(0), rehash_keys(unigrams, previous[:-1])
    )
    features = np.column_stack([unigrams, bigrams]).ravel() % np.uint64(buckets)
    return features.view(np.int64), 2 * terms.bounds
