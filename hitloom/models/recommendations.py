"""Recommend unseen pages using association rules mined from what visitors of the same pages viewed next.

Within this module a page is identified by its ``rank`` in its app, ordered by visitor count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.clock import HOUR, arrival_millis, floor_to
from hitloom.functions.text import all_non_empty
from hitloom.models.scoring import ModelResult
from hitloom.operators.events import is_view
from hitloom.operators.joins import lookup_join, salted_lookup_join
from hitloom.operators.ordered import with_lag_and_lead, with_row_number
from hitloom.operators.ranking import collect_in_position_order, top_n_per_group
from hitloom.operators.sessions import VISITOR
from hitloom.workspace import materialize

_PAGE_KEY = ("app", "rank")
_RANKS_PER_SLICE = 1 << 16
_FIRST_BAND_WIDTH = 6


def recommend_pages(events: DataFrame, cutoff_ms: int, size: int = 10) -> ModelResult:
    """Recommend the top ``size`` unseen ``urls`` to everyone who visited an app before ``cutoff_ms``.

    The confidence of a rule A -> B is the fraction of A's visitors whose next new page was B. A page's
    score is its popularity, boosted by the most confident rule from any page the visitor has seen. All
    rules are considered, and the app-wide top pages are found exactly, without scoring every page. The
    model is evaluated on later views against a baseline of the most popular unseen pages.
    """
    arrival_ms = arrival_millis()
    first_views = events.filter(is_view() & all_non_empty(*VISITOR, "url")).groupBy(
        *VISITOR, "url"
    )
    first_views = materialize(
        first_views.agg(F.min(arrival_ms).alias("first_ms")), "viewed"
    )
    is_training = F.col("first_ms") < cutoff_ms

    pages = (
        first_views.filter(is_training)
        .groupBy("app", "url")
        .agg(F.count("*").alias("visitors"))
    )
    pages = materialize(
        with_row_number(pages, "rank", ["app"], [F.desc("visitors"), "url"]), "pages"
    )
    seen = materialize(
        salted_lookup_join(
            first_views.filter(is_training), pages, ["app", "url"], "visitors"
        ).drop("url"),
        "seen",
    )
    visitors = materialize(
        _with_score_threshold(_build_visitor_profiles(seen, size), pages), "visitors"
    )

    candidates = materialize(
        lookup_join(_unseen_candidates(seen, visitors, size), pages, _PAGE_KEY),
        "candidates",
    )
    top_candidates = top_n_per_group(
        candidates, VISITOR, [_score("visitors").desc(), "rank"], size
    )
    url_lists = materialize(
        top_candidates.groupBy(*VISITOR).agg(
            collect_in_position_order("url").alias("urls")
        ),
        "lists",
    )
    result = visitors.select(*VISITOR, "seen_urls").join(
        url_lists, list(VISITOR), "left"
    )

    predictions = url_lists.select(
        *VISITOR, F.explode("urls").alias("url"), F.lit(True).alias("is_model")
    )
    predictions = predictions.union(
        candidates.filter("is_popular").select(*VISITOR, "url", F.lit(False))
    )
    metrics = predictions.join(
        first_views.filter(~is_training), [*VISITOR, "url"], "semi"
    ).agg(
        F.count_if("is_model").alias("hits"),
        F.count_if(~F.col("is_model")).alias("baseline_hits"),
    )
    return ModelResult(
        result.withColumn("urls", F.coalesce("urls", F.array())), metrics
    )


def _score(visitors: str) -> Column:
    return F.col(visitors) * (1 + F.col("confidence"))


def _build_association_rules(seen: DataFrame) -> DataFrame:
    """Build rules from each page to its successors (``to_rank``), with ``confidence`` and ``position`` by score."""
    sliced = seen.withColumn("slice", floor_to("first_ms", HOUR))
    ordered = with_lag_and_lead(
        sliced, VISITOR, ["first_ms", "rank"], F.struct("rank", "visitors")
    )
    rules = (
        ordered.filter(F.col("next").isNotNull())
        .groupBy(
            *_PAGE_KEY,
            "visitors",
            F.col("next.rank").alias("to_rank"),
            F.col("next.visitors").alias("to_visitors")
        )
        .agg((F.count("*") / F.col("visitors")).alias("confidence"))
    )
    return with_row_number(
        rules, "position", _PAGE_KEY, [_score("to_visitors").desc(), "to_rank"]
    )


def _build_visitor_profiles(seen: DataFrame, size: int) -> DataFrame:
    """Return each visitor's ``seen_urls`` and top ``size`` unseen ranks (``popular``), which may exceed the app's max."""
    rank = F.col("rank")
    counts = seen.groupBy(*VISITOR).agg(F.count("*").alias("seen_urls"))
    # Unseen ranks are the gaps that follow a seen rank or the sentinel rank 0.
    seen_ranks = seen.select(*VISITOR, rank).union(counts.select(*VISITOR, F.lit(0)))
    with_next_rank = with_lag_and_lead(
        seen_ranks.withColumn("slice", floor_to(rank, _RANKS_PER_SLICE)),
        VISITOR,
        ["rank"],
        rank,
    )
    gaps = top_n_per_group(
        with_next_rank.filter(~F.col("next").eqNullSafe(rank + 1)),
        VISITOR,
        [rank],
        size,
    )
    unseen = gaps.withColumn(
        "unseen", F.sequence(rank + 1, F.least(F.col("next") - 1, rank + size))
    )
    popular_ranks = F.slice(F.flatten(collect_in_position_order("unseen")), 1, size)
    return counts.join(
        unseen.groupBy(*VISITOR).agg(popular_ranks.alias("popular")), list(VISITOR)
    )


def _with_score_threshold(visitors: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``bar``, a lower bound on the scores of a visitor's ``popular`` pages; null if the app has too few pages."""
    thresholds = pages.select(
        "app", F.col("rank").alias("last_rank"), F.col("visitors").alias("bar")
    )
    return lookup_join(
        visitors.withColumn("last_rank", F.array_max("popular")),
        thresholds,
        ["app", "last_rank"],
        "left",
    )


def _band(position: Column) -> Column:
    """Bucket a page's rules into bands of doubling width. The first band is wide enough for most visitors."""
    return F.greatest(F.length(F.bin(position)), F.lit(_FIRST_BAND_WIDTH))


def _unseen_candidates(seen: DataFrame, visitors: DataFrame, size: int) -> DataFrame:
    """Return each visitor's most popular unseen pages (``is_popular``) and any that may outrank them, with ``confidence``."""

    def may_outrank(rank_col: str, score: Column) -> Column:
        return (F.col(rank_col) > F.col("last_rank")) & (score > F.col("bar"))

    rules = (
        _build_association_rules(seen)
        .withColumn("band", _band(F.col("position")))
        .drop("position")
    )
    history = materialize(
        salted_lookup_join(seen.drop("first_ms"), visitors, VISITOR, "seen_urls"),
        "history",
    )
    # A page has no more rules than visitors, and its top ``size`` rules to unseen pages lie within its first
    # ``max_position``. Joining by band limits fan-out, so a hub page's visitors aren't joined to all its rules.
    max_position = F.least(F.col("seen_urls") + size, "visitors")
    banded_history = history.withColumn(
        "band", F.explode(F.sequence(F.lit(_FIRST_BAND_WIDTH), _band(max_position)))
    )
    rule_candidates = (
        salted_lookup_join(
            banded_history.drop("visitors"),
            materialize(rules, "leads"),
            [*_PAGE_KEY, "band"],
            "visitors",
        )
        .filter(
            F.array_contains("popular", F.col("to_rank"))
            | may_outrank("to_rank", _score("to_visitors"))
        )
        .select(*VISITOR, F.col("to_rank").alias("rank"), "confidence")
    )
    popular_candidates = visitors.select(
        *VISITOR, F.explode("popular").alias("rank"), F.lit(True).alias("is_popular")
    )
    # A rule at most doubles a page's score, so no other seen page can be among the rule candidates.
    seen_to_exclude = history.filter(may_outrank("rank", 2 * F.col("visitors")))
    return (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        # Candidates are partitioned by source page, so map-side aggregation would fill memory and save little.
        .repartition(*VISITOR, "rank")
        .groupBy(*VISITOR, "rank")
        .agg(
            F.zeroifnull(F.max("confidence")).alias("confidence"),
            (F.count("is_popular") > 0).alias("is_popular"),
        )
        .join(seen_to_exclude, [*VISITOR, "rank"], "anti")
    )
