"""Per-app navigation graphs and page metrics: transitions, centrality, click depth and conversion probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.operators import graphs
from hitloom.operators.joins import lookup_join
from hitloom.operators.ranking import with_group_total
from hitloom.operators.sessions import page_visits, with_moves
from hitloom.workspace import materialize

HOME_PAGE = "home"
GOAL_PAGE = "order/done"


def navigation_graph(events: DataFrame) -> DataFrame:
    """Build edges from ``url`` to ``to_url`` (null for exits), with the transition count as ``weight``."""
    return (
        with_moves(page_visits(events))
        .groupBy("app", "url", "to_url")
        .agg(F.count("*").alias("weight"))
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute page-to-page transition counts and probabilities per source page, including reloads."""
    edges = (
        navigation_graph(events)
        .filter(F.col("to_url").isNotNull())
        .toDF("app", "from_url", "to_url", "moves")
    )
    probability = F.col("moves") / F.col("total")
    return with_group_total(edges, "moves", ["app", "from_url"]).select(
        *edges.columns, probability.alias("probability")
    )


def centrality(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank within its app, weighting edges by transition count and ignoring reloads."""
    graph = navigation_graph(events).withColumn("to_url", F.nullif("to_url", "url"))
    return graphs.page_rank(materialize(graph, "navigation"), damping)


def click_depths(events: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Return each page's shortest-path distance from ``home`` and its parent on that path, or null if unreachable."""
    graph = materialize(navigation_graph(events), "navigation")
    depths = materialize(graphs.depths(graph, home), "depths")
    edges_with_depth = lookup_join(graph, depths, ["app", "url"], "left")
    # The parent is the linking page closest to home, with ties broken by the smallest URL.
    parent_candidates = edges_with_depth.filter(
        F.col("to_url").isNotNull() & F.col("depth").isNotNull()
    ).select(
        "app", F.col("to_url").alias("url"), F.struct("depth", "url").alias("offer")
    )
    return (
        edges_with_depth.select("app", "url", "depth")
        .unionByName(parent_candidates, allowMissingColumns=True)
        .groupBy("app", "url")
        .agg(
            F.min("depth").alias("depth"),
            F.when(F.min("depth") > 0, F.min("offer")["url"]).alias("parent_url"),
        )
    )


def conversion_probabilities(
    events: DataFrame, goal: str = GOAL_PAGE, max_steps: int = 10
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from each page, treating navigation as a Markov chain."""
    return graphs.compute_hitting_probabilities(
        materialize(navigation_graph(events), "navigation"), goal, max_steps
    )
