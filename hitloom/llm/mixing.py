"""Mix sources to target weights: whole epochs first, then a quality-weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (*Weighted random sampling with a reservoir*, 2006):
sorting by an exponential key divided by the weight samples documents without replacement.
Only DataFrame functions are used, and no single task has to process an entire source or the full source list.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.corpus import text_hash, uniform, sanitized_text, words
from hitloom.operators.joins import salted_lookup_join
from hitloom.operators.ordered import with_prefix_sums
from hitloom.workspace import materialize

SourceWeights = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-9


def weights_from_mapping(
    weights: Mapping[str | None, float], others: float = 0.0
) -> SourceWeights:
    """Assign source weights from a mapping, defaulting to ``others`` for unlisted sources."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for pair in weights.items()
            if pair[0] is not None
            for item in pair
        )
    )
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        weight_map.cast("map<string,double>")[F.col("source")]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(others))
    )


def round_robin_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, {"turn": F.lit(1)}, [], [F.asc_nulls_last("source")]
        )
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn("weight", weights[F.col("turn") % len(cycle)]).drop(
            "turn"
        )

    return assign_weights


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``text``, ``source``) to include in the mix.

    The budget, ``budget_share`` times the total size, is split across sources by ``weights``. Each
    source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed. Every document gets one copy for each of its source's whole ``epochs``, plus one if
    its midpoint in the sampled order falls within the remaining budget. A source's total ``taken``
    (``copies`` times ``size``) is therefore within half a document of its target. The result is
    deterministic, regardless of input partitioning.

    ``size`` defaults to the word count and ``quality`` to the fraction of words that are distinct.
    Null, empty and blank texts have size 0, and long texts are not truncated. Documents with null or
    non-positive quality are sampled last. A null source is treated as its own source. Duplicate rows
    tie and are selected individually. Other columns are ignored, and empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    text_words = words(sanitized_text())
    size = F.size(text_words) if size is None else size
    if quality is None:
        quality = F.size(F.array_distinct(text_words)) / F.greatest(
            F.size(text_words), F.lit(1)
        )
    metric_columns = (
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
        ).alias("quality"),
    )
    doc_metrics = materialize(
        documents.select("doc_id", text_hash(), "source", *metric_columns), "measured"
    )

    aggregations = F.sum("size").alias("source_size"), F.count("*").alias("documents")
    sources = materialize(doc_metrics.groupBy("source").agg(*aggregations), "sources")
    targets = _allocate_source_budgets(
        materialize(weights(sources), "weights"), budget_share, max_epochs
    )

    sampling_key = -F.log(uniform("mix", seed, "doc_id", "text_hash")) / F.col(
        "quality"
    )
    ordered = with_prefix_sums(
        doc_metrics,
        {"before": F.col("size")},
        ["source"],
        [sampling_key, "doc_id", "text_hash", "size"],
    )
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    is_sampled = F.col("before") + F.col("size") / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = epochs + is_sampled.cast("bigint")
    return salted_lookup_join(ordered, targets, ["source"], "documents").select(
        *doc_metrics.columns,
        "source_size",
        "target",
        epochs.alias("epochs"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget in proportion to source weights, up to each source's cap (water-filling).

    Each iteration redistributes the excess from capped sources until no additional source hits its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale, previous_scale = 0.0, -1.0
    while scale > previous_scale:
        is_capped = cap < weight * scale
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)")))
        )
        scale, previous_scale = (
            max(scale, sources.agg(next_scale).first()[0] or 0.0),
            scale,
        )
    target = F.least(cap, weight * scale)
    return sources.select("source", "source_size", "documents", target.alias("target"))
