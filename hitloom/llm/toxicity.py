"""A toxicity classifier trained by positive-unlabelled (PU) learning, which needs no labelled clean examples.

The unlabelled data is a mixture with a known fraction of toxic documents, the class prior. Subtracting
the prior-weighted loss on the toxic examples from the unlabelled loss estimates the loss on clean text.
A flexible model can push this estimate below zero, so training reverses its gradient whenever it does
(Kiryo et al., *Positive-Unlabeled Learning with Non-Negative Risk Estimator*, 2017).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    lots,
    get_bytes_and_offsets,
    slice_by_size,
    split_terms,
    sum_segments,
)
from hitloom.llm.corpus import broadcast_if_small, text_hash, select_texts
from hitloom.llm.descent import minimise
from hitloom.workspace import materialize

_FEATURE_SCHEMA = "is_toxic boolean, places binary, values binary"
_WEIGHT_DECAY = 1e-6
# Among n terms, about one reaches a log-likelihood ratio of log(n) by chance. Terms that reach this
# fraction of log(n) get a dedicated weight; all others share the hash buckets.
_EVIDENCE_THRESHOLD = 1 / 3
_BUCKETS = 1 << 14
# Hash buckets can overfit. Their L1 penalty per unit of weight is this fraction of the cost of one
# false negative, and their initial step size is smaller than that of the selected terms.
_BUCKET_PENALTY = 0.1
_BUCKET_STEP_SCALE = 0.03
# As fractions of the prior: the smoothing width of the risk's hinge at zero, and the convergence tolerances.
_HINGE_SMOOTHING = 0.02
_COARSE_TOLERANCE = 3e-2
_TOLERANCE = 3e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over log term counts: one weight per hash in ``terms``, then one per bucket of other terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        max_terms: int = 4096,
    ) -> "ToxicityModel":
        """Train on two DataFrames of ``doc_id`` and ``text``, deduplicating each by text.

        ``prior`` is the fraction of distinct unlabelled texts that are toxic. Up to ``max_terms`` of the
        most discriminative terms get a dedicated weight, and all others are hashed into buckets. If either
        DataFrame is empty, the model predicts the prior for every text.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must lie between 0 and 1")
        toxic = materialize(select_texts(toxic).select("text").distinct(), "toxic")
        unlabelled = select_texts(unlabelled)
        prior = min(max(prior, 1e-9), 1 - 1e-9)
        if toxic.isEmpty() or unlabelled.isEmpty():
            return cls(
                np.zeros(0, np.int64), np.zeros(_BUCKETS), math.log(prior / (1 - prior))
            )
        unlabelled = _deduplicate_texts(unlabelled)
        terms = _select_discriminative_terms(toxic, unlabelled, max_terms)
        training = toxic.withColumn("is_toxic", F.lit(True)).union(
            unlabelled.withColumn("is_toxic", F.lit(False))
        )
        features = materialize(
            training.mapInArrow(partial(_pack_features, terms), _FEATURE_SCHEMA),
            "features",
        )
        parameters = _minimise_risk(features, prior, len(terms), toxic.count())
        return cls(terms, parameters[:-1], float(parameters[-1]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ``score``, the toxicity probability given only its full text.

        Null or empty texts are scored by the bias alone, and identical texts get identical scores. Duplicate
        rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
        """
        score_fn = partial(
            _score_batches, self.terms, np.append(self.weights, self.bias)
        )
        return select_texts(documents, text_hash()).mapInArrow(
            score_fn, "doc_id long, text_hash long, score double"
        )


class _Examples(NamedTuple):
    """A sparse document-feature matrix in CSR format: ``bounds`` holds row offsets and ``places`` column indices."""

    bounds: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray) -> "_Examples":
        tokens = split_terms(texts)
        hashes = tokens.hashes().view(np.int64)
        term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        feature_indices = np.where(
            term_indices >= 0, term_indices, len(terms) + hashes % _BUCKETS
        )
        pairs, counts = np.unique(
            tokens.owners() << 32 | feature_indices[tokens.codes], return_counts=True
        )
        offsets = sizes_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
        return cls(
            offsets, pairs & 0xFFFFFFFF, np.log2(1.0 + counts).astype(np.float16)
        )

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return each document's predicted probability. The last element of ``parameters`` is the bias."""
        margins = (
            sum_segments(parameters[self.places] * self.values, self.bounds)
            + parameters[-1]
        )
        return np.exp(-np.logaddexp(0, -margins))

    def total_score(self, parameters: np.ndarray) -> np.ndarray:
        """Return the sum of the scores (the sigmoid loss if all documents were clean), followed by its gradient."""
        scores = self.scores(parameters)
        # Quantized values sum without rounding error, so the fit doesn't depend on row order.
        scores, derivatives = (
            np.round(np.array([scores, scores * (1 - scores)]) * 2**24) / 2**24
        )
        weight_gradient = np.bincount(
            self.places,
            np.repeat(derivatives, np.diff(self.bounds)) * self.values,
            len(parameters) - 1,
        )
        return np.concatenate([[scores.sum()], weight_gradient, [derivatives.sum()]])

    def total_squares(self, width: int) -> np.ndarray:
        """Return the sum of squared values for each feature."""
        return np.bincount(self.places, self.values**2, width)


def _minimise_risk(
    features: DataFrame, prior: float, terms: int, num_positives: int
) -> np.ndarray:
    """Minimise the non-negative PU risk over all rows. Weights stay non-negative, so padding can't mask a toxic term."""
    width = terms + _BUCKETS
    buckets = slice(terms, width)
    l1_penalty = np.zeros(width + 1)
    l2_penalty = np.append(np.full(width, _WEIGHT_DECAY / prior), 0)
    l1_penalty[buckets] = _BUCKET_PENALTY / num_positives
    mean_squares, _ = _compute_class_means(
        features, width, partial(_Examples.total_squares, width=width)
    )
    step_sizes = 1 / (np.append(mean_squares, 1) + 0.01)
    step_sizes[buckets] *= _BUCKET_STEP_SCALE

    def objective(
        class_prior: float, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        unlabelled, toxic = _compute_class_means(
            features, width, partial(_Examples.total_score, parameters=parameters)
        )
        clean = unlabelled / class_prior - toxic
        clean_risk = math.hypot(clean[0], _HINGE_SMOOTHING)
        loss = (
            1
            - toxic[0]
            + clean_risk
            + ((l1_penalty + l2_penalty * parameters / 2) * parameters).sum()
        )
        return (
            loss,
            clean[0] / clean_risk * clean[1:]
            - toxic[1:]
            + l1_penalty
            + l2_penalty * parameters,
        )

    # With a small prior, training can get stuck on an all-clean plateau. A coarse, balanced warm start avoids it.
    lower_bounds = np.append(np.zeros(width), -np.inf)
    warm_start = minimise(
        partial(objective, max(prior, 0.5)),
        np.zeros(width + 1),
        lower_bounds,
        step_sizes,
        _COARSE_TOLERANCE,
    )
    return minimise(
        partial(objective, prior), warm_start, lower_bounds, step_sizes, _TOLERANCE
    )


def _compute_class_means(
    features: DataFrame, width: int, total: Callable[[_Examples], np.ndarray]
) -> np.ndarray:
    """Average ``total`` per document for each class (unlabelled, toxic). Tasks return only their two partial sums."""
    coalesced = features.coalesce(features.sparkSession.sparkContext.defaultParallelism)
    partial_sums = coalesced.mapInArrow(
        partial(_sum_by_class, width, total), "is_toxic boolean, sums binary"
    ).collect()
    sums = np.array(
        [
            sum(
                np.frombuffer(row.sums) for row in partial_sums if row.is_toxic == label
            )
            for label in (False, True)
        ]
    )
    return sums[:, 1:] / sums[:, :1]


def _sum_by_class(
    width: int,
    total: Callable[[_Examples], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for label in pc.unique(batch["is_toxic"]).to_pylist():
            rows = batch.filter(pc.equal(batch["is_toxic"], label))
            # Once unpacked and multiplied, an entry takes 16 times the memory of its stored value.
            for span in slice_by_size(16 * pc.binary_length(rows["values"]).to_numpy()):
                (indices, _), (values, offsets) = get_bytes_and_offsets(
                    rows["places"][span]
                ), get_bytes_and_offsets(rows["values"][span])
                indices = indices.view(np.min_scalar_type(width))
                values = values.view(np.float16)
                examples = _Examples(
                    offsets // values.itemsize,
                    indices.astype(np.intp),
                    values.astype(np.float64),
                )
                sums[label] = sums.get(label, 0.0) + np.append(
                    len(offsets) - 1, total(examples)
                )
    for label, class_sums in sums.items():
        yield pa.record_batch({"is_toxic": [label], "sums": [class_sums.tobytes()]})


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values. Hashes are counted first, so only potential duplicates are grouped by text."""
    hashed = documents.select("text", text_hash())
    counts = hashed.groupBy("text_hash").count()
    duplicate_hashes = broadcast_if_small(
        materialize(counts.filter("count > 1").drop("count"), "repeated")
    )
    deduplicated = materialize(
        hashed.join(duplicate_hashes, "text_hash", "left_semi")
        .select("text")
        .distinct(),
        "copied",
    )
    return (
        hashed.join(duplicate_hashes, "text_hash", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def _select_discriminative_terms(
    toxic: DataFrame, unlabelled: DataFrame, max_terms: int
) -> np.ndarray:
    """Select terms that are overrepresented in toxic documents, using the log-likelihood ratio of Dunning (1993)."""

    def count_terms(documents: DataFrame, output_col: str) -> DataFrame:
        return documents.mapInArrow(
            _count_document_frequencies, "term long, count long"
        ).withColumnRenamed("count", output_col)

    toxic_count = F.col("toxic")
    unlabelled_count = F.col("others")
    partial_counts = (
        count_terms(toxic, "toxic")
        .unionByName(count_terms(unlabelled, "others"), allowMissingColumns=True)
        .fillna(0)
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum(toxic_count).alias("toxic"), F.sum(unlabelled_count).alias("others")
        ),
        "terms",
    )
    total = toxic_count + unlabelled_count
    base_rate, num_candidates = (
        counts.agg(F.sum(toxic_count) / F.sum(total), F.count_if(toxic_count > 0))
        .fillna(0)
        .first()
    )
    llr = toxic_count * F.log(F.try_divide(toxic_count, total * base_rate))
    llr += F.when(
        unlabelled_count > 0,
        unlabelled_count
        * F.log(F.try_divide(unlabelled_count, total * (1 - base_rate))),
    ).otherwise(0.0)
    significant_terms = counts.filter(
        (toxic_count > total * base_rate)
        & (llr >= _EVIDENCE_THRESHOLD * math.log(max(num_candidates, 1)))
    )
    return (
        significant_terms.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches):
        tokens = split_terms(batch["text"])
        pairs = np.sort(tokens.owners() << 32 | tokens.codes)
        counts = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF)
        yield pa.record_batch({"term": tokens.hashes().view(np.int64), "count": counts})


def _pack_features(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches):
        offsets, indices, values = _Examples.of(batch["text"], terms)
        indices = to_binary_array(
            indices.astype(np.min_scalar_type(len(terms) + _BUCKETS)), offsets
        )
        yield pa.record_batch(
            {
                "is_toxic": batch["is_toxic"],
                "places": indices,
                "values": to_binary_array(values, offsets),
            }
        )


def _score_batches(
    terms: np.ndarray, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in lots(batches):
        scores = _Examples.of(batch["text"], terms).scores(parameters)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "score": scores,
            }
        )
