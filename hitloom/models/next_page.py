"""Predict the pages that a visitor opens next, so that apps can preload them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import arrival_millis
from hitloom.models.scoring import ModelResult
from hitloom.operators.joins import lookup_join
from hitloom.operators.ranking import (
    collect_in_position_order,
    top_n_per_group,
    with_group_total,
)
from hitloom.operators.sessions import VISITOR, page_visits, with_moves
from hitloom.workspace import materialize

# Smoothing pseudo-count per source page, split according to the app's overall distribution of target pages.
_PRIOR_TRANSITIONS = 10
_SOURCE_PAGE_KEY = ("app", "from_url")


def predict_next_pages(events: DataFrame, cutoff_ms: int, size: int = 3) -> ModelResult:
    """Predict the top ``size`` ``next_urls`` for every page with an outgoing transition received before ``cutoff_ms``.

    The model is a Markov chain smoothed towards the app's most popular targets, which dominate for pages
    with few transitions. It is evaluated on later transitions against always predicting those targets.
    """
    visits = page_visits(
        events.withColumn("is_training", arrival_millis() < cutoff_ms), "is_training"
    )
    transitions = with_moves(visits, [*VISITOR, "is_training"]).filter(
        F.col("to_url").isNotNull()
    )
    transitions = materialize(
        transitions.groupBy(
            "is_training", "app", F.col("url").alias("from_url"), "to_url"
        ).count(),
        "moves",
    )
    training = transitions.filter("is_training").drop("is_training")

    targets = training.groupBy("app", "to_url").agg(F.sum("count").alias("arrivals"))
    top_targets = top_n_per_group(
        targets, ["app"], [F.desc("arrivals"), "to_url"], size
    )
    top_targets = top_targets.groupBy("app").agg(
        collect_in_position_order("to_url").alias("favourites")
    )
    sources = lookup_join(
        training.groupBy(*_SOURCE_PAGE_KEY).agg(F.sum("count").alias("training_moves")),
        top_targets,
        ["app"],
    )
    # An unobserved transition is scored by its prior alone, so it can't outrank the app's top targets.
    candidates = (
        training.unionByName(
            sources.select(
                *_SOURCE_PAGE_KEY,
                F.explode("favourites").alias("to_url"),
                F.lit(0).alias("count")
            )
        )
        .groupBy(*_SOURCE_PAGE_KEY, "to_url")
        .agg(F.sum("count").alias("count"))
    )
    smoothed_count = F.col("count") + _PRIOR_TRANSITIONS * F.col("arrivals") / F.col(
        "total"
    )
    with_priors = lookup_join(
        candidates, with_group_total(targets, "arrivals", ["app"]), ["app", "to_url"]
    )
    top_candidates = top_n_per_group(
        with_priors, _SOURCE_PAGE_KEY, [smoothed_count.desc(), "to_url"], size
    )
    model = (
        top_candidates.groupBy(*_SOURCE_PAGE_KEY)
        .agg(collect_in_position_order("to_url").alias("next_urls"))
        .join(sources, list(_SOURCE_PAGE_KEY))
    )
    model = materialize(model, "next-pages")

    metrics = lookup_join(
        transitions.filter(~F.col("is_training")), model, _SOURCE_PAGE_KEY
    ).agg(
        F.sum("count").alias("test_moves"),
        F.sum(
            F.when(F.array_contains("next_urls", F.col("to_url")), F.col("count"))
        ).alias("hits"),
        F.sum(
            F.when(F.array_contains("favourites", F.col("to_url")), F.col("count"))
        ).alias("baseline_hits"),
    )
    return ModelResult(
        model.select(*_SOURCE_PAGE_KEY, "training_moves", "next_urls"),
        metrics.fillna(0),
    )
