"""Iterative, join-based algorithms for per-app navigation graphs of any size.

A *graph* has the columns ``app``, ``url``, ``to_url`` and ``weight``. Every page appears as a ``url``;
a row with a null ``to_url`` represents exits from that page rather than a link.

Links are partitioned and cached once, with hub pages salted across several tasks, so each iteration
shuffles only one value per page. Iterations are chained and periodically checkpointed to the shared folder.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.operators.joins import lookup_join, map_lookup
from hitloom.workspace import IterationState, bind_to_session, materialize, persisted

LINKS_PER_TASK = 1_000_000

_PAGE_KEY = ("app", "url")
_STEPS_PER_CHECKPOINT = 20
_EXTRAPOLATION_STEPS = 5
# Below this many links, task startup overhead outweighs the extra parallelism.
_MIN_LINKS_PER_TASK = 25_000
_ITERATION_SPARK_CONF = {
    # Partition sizes and skew are handled up front, so replanning after every shuffle only adds overhead.
    "spark.sql.adaptive.enabled": False,
    # There are no filters to infer along a chain of joins.
    "spark.sql.constraintPropagation.enabled": False,
    # Let identical iterations share one generated class, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": False,
}


def page_rank(
    graph: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each page's weighted PageRank ``score``. An app's scores sum to 1, with L1 error within ``tolerance``.

    Teleportation and the score of dangling pages are distributed uniformly over the app's pages, so the
    scores are proportional to the solution of ``x = 1 + damping * inflow(x)``. After each checkpoint, an app
    restarts from the combination of its last few iterates that minimises the residual (Sidi, *Vector
    extrapolation methods with applications to PageRank*, 2008). Each app stops iterating once it converges.
    """
    pages, links = _index_graph(graph)
    # Zero-weight self-loops keep every page in the result and carry its previous iterates forward.
    self_loops = pages.select(
        "page", F.col("page").alias("to_page"), F.lit(0.0).alias("share")
    )
    iterates = [F.col(f"x{step}") for step in range(_EXTRAPOLATION_STEPS + 1)]
    deltas = [curr - prev for prev, curr in pairwise(iterates)]
    inner_products = F.array(
        *(
            F.sum(left * right)
            for left, right in combinations_with_replacement(deltas, 2)
        )
    )
    ranks = pages.select("app", "page", F.lit(1.0).alias("x0"))
    converged_dfs = []
    prev_residuals, plain_iteration_apps = {}, set()
    with _salted_link_joiner(
        links.select(*self_loops.columns).union(self_loops), links_per_task
    ) as join_links:
        while True:
            checkpoint = materialize(
                _run_pagerank_steps(ranks, join_links, damping), "page-rank"
            )
            app_stats = (
                checkpoint.groupBy("app")
                .agg(F.sum(iterates[-1]), F.sum(F.abs(deltas[-1])), inner_products)
                .collect()
            )
            converged_totals, weights_by_app = {}, {}
            for app, total, residual, gram in app_stats:
                # Plain iteration is guaranteed to reduce the residual to rounding error; extrapolation is not.
                is_stalled = residual > prev_residuals.get(app, math.inf) * damping ** (
                    _STEPS_PER_CHECKPOINT / 2
                )
                if 2 * residual <= tolerance * (1 - damping) * total or (
                    is_stalled and app in plain_iteration_apps
                ):
                    converged_totals[app] = total
                    continue
                if is_stalled:
                    plain_iteration_apps.add(app)
                prev_residuals[app], weights_by_app[app] = (
                    residual,
                    _compute_extrapolation_weights(
                        gram, is_plain=app in plain_iteration_apps
                    ),
                )
            score = iterates[-1] / map_lookup(
                "app", converged_totals, "map<string, double>"
            )
            converged_dfs.append(
                checkpoint.filter(F.col("app").isin(*converged_totals)).select(
                    "page", score.alias("score")
                )
            )
            if not weights_by_app:
                return pages.join(reduce(DataFrame.union, converged_dfs), "page").drop(
                    "page"
                )
            weights = map_lookup("app", weights_by_app, "map<string, array<double>>")
            extrapolated = sum(
                weights[i] * iterate for i, iterate in enumerate(iterates[1:])
            )
            ranks = checkpoint.filter(F.col("app").isin(*weights_by_app)).select(
                "app", "page", extrapolated.alias("x0")
            )


def depths(
    graph: DataFrame, root_url: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute each reachable page's ``depth``: its shortest-path distance in links from its app's ``root_url``.

    Most pages have a single predecessor, which determines their depth. The search visits only the
    remaining pages (junctions), and each iteration materializes only those whose distance improved.
    """
    pages, links = _index_graph(graph)
    links = links.filter(F.col("page") != F.col("to_page")).select("page", "to_page")
    anchors = _find_anchors(pages, links, root_url)
    junctions = anchors.filter("offset = 0").select(F.col("page").alias("to_page"))
    junction_links = lookup_join(
        lookup_join(links, junctions, ["to_page"]), anchors, ["page"]
    )
    junction_links = junction_links.groupBy(
        F.col("anchor").alias("page"), "to_page"
    ).agg((F.min("offset") + 1).alias("length"))

    visited = frontier = pages.filter(F.col("url") == root_url).select(
        "page", F.lit(0).alias("depth")
    )
    with _salted_link_joiner(
        materialize(junction_links, "junction-links"), links_per_task
    ) as join_links:
        while not frontier.isEmpty():
            candidate_depth = (F.col("depth") + F.col("length")).alias("offer")
            candidates = join_links(frontier).select(
                F.col("to_page").alias("page"), candidate_depth
            )
            best = candidates.unionByName(visited, allowMissingColumns=True).groupBy(
                "page"
            )
            best = best.agg(
                F.min("offer").alias("depth"), F.min("depth").alias("known")
            )
            frontier = materialize(
                best.filter("known IS NULL OR depth < known").drop("known"), "frontier"
            )
            visited = visited.union(frontier)
    anchor_depths = visited.groupBy(F.col("page").alias("anchor")).agg(
        F.min("depth").alias("depth")
    )
    reachable_pages = pages.join(
        lookup_join(anchors, anchor_depths, ["anchor"]), "page"
    )
    return reachable_pages.select(
        *_PAGE_KEY, (F.col("depth") + F.col("offset")).alias("depth")
    )


def compute_hitting_probabilities(
    graph: DataFrame,
    goal_url: str,
    max_steps: int,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute the probability (``chance``) that a random walk from each page reaches ``goal_url`` within ``max_steps``.

    The walk picks one of a page's rows in proportion to its weight, and terminates if ``to_url`` is null.
    """
    pages, links = _index_graph(graph)
    probabilities = pages.filter(F.col("url") == goal_url).select(
        "page", F.lit(1.0).alias("chance")
    )
    reversed_links = links.select("to_page", "page", "odds").toDF(
        "page", "to_page", "odds"
    )
    state = IterationState(graph.sparkSession, "chances")
    probability = F.least(F.sum(F.col("odds") * F.col("chance")), F.lit(1.0)).alias(
        "chance"
    )
    # A self-loop keeps the goal page's probability at 1.
    with _salted_link_joiner(
        reversed_links.union(probabilities.select("page", "page", "chance")),
        links_per_task,
    ) as join_links:
        for step in range(1, max_steps + 1):
            probabilities = (
                join_links(probabilities)
                .groupBy(F.col("to_page").alias("page"))
                .agg(probability)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == max_steps:
                probabilities = state.advance(probabilities)
    return (
        pages.join(probabilities, "page", "left").drop("page").fillna({"chance": 0.0})
    )


def _index_graph(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pages and links keyed by numeric page ids, to avoid shuffling URLs repeatedly.

    ``share`` is a link's fraction of its page's outgoing link weight; ``odds`` is its fraction of the
    page's total weight, including exits.
    """
    link_weight = F.when(F.col("to_url").isNotNull(), F.col("weight"))
    pages = graph.groupBy(*_PAGE_KEY).agg(
        F.sum("weight").alias("total"), F.sum(link_weight).alias("linked")
    )
    # Sort first so that a recomputed task assigns the same ids.
    pages = materialize(
        pages.sortWithinPartitions(*_PAGE_KEY).withColumn(
            "page", F.monotonically_increasing_id()
        ),
        "pages",
    )
    targets = pages.select(
        "app", F.col("url").alias("to_url"), F.col("page").alias("to_page")
    )
    links = lookup_join(
        lookup_join(graph, targets, ["app", "to_url"]), pages, _PAGE_KEY
    ).select(
        "page",
        "to_page",
        (F.col("weight") / F.col("linked")).alias("share"),
        (F.col("weight") / F.col("total")).alias("odds"),
    )
    return pages.select("page", *_PAGE_KEY), materialize(links, "links")


@contextmanager
def _salted_link_joiner(
    links: DataFrame, links_per_task: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins rows keyed by ``page`` to that page's outgoing links.

    A hub's links are salted into buckets of about ``links_per_task``, and its row is replicated to each.
    There is at most one hub per ``links_per_task`` links, so the hub list is small enough to collect.
    """
    page = F.col("page")
    num_links = links.count()
    spark = links.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_links // _MIN_LINKS_PER_TASK
    )
    iteration_session = spark.newSession()
    for name, value in _ITERATION_SPARK_CONF.items():
        iteration_session.conf.set(name, value)
    iteration_session.conf.set(
        "spark.sql.shuffle.partitions",
        max(parallelism, num_links // links_per_task + 1),
    )
    hub_degrees = links.groupBy("page").count().filter(F.col("count") > links_per_task)
    salts_per_hub = dict(
        hub_degrees.select("page", F.ceil(F.col("count") / links_per_task)).collect()
    )
    num_salts = F.when(
        page.isin(*salts_per_hub), map_lookup(page, salts_per_hub, "map<bigint, int>")
    ).otherwise(1)
    salted_links = bind_to_session(iteration_session, links).withColumn(
        "piece", F.pmod(F.hash("to_page"), num_salts)
    )
    # Without hubs, per-page aggregates are already co-partitioned with their links.
    join_keys = ["page", "piece"] if salts_per_hub else ["page"]
    with persisted(salted_links.repartition(*join_keys)) as salted_links:

        def join_links(df: DataFrame) -> DataFrame:
            replicated = (
                df.withColumn("piece", F.explode(F.sequence(F.lit(0), num_salts - 1)))
                if salts_per_hub
                else df
            )
            return salted_links.join(replicated.hint("shuffle_hash"), join_keys)

        yield join_links


def _run_pagerank_steps(
    ranks: DataFrame, join_links: Callable[[DataFrame], DataFrame], damping: float
) -> DataFrame:
    """Iterate from each page's ``x0`` for one checkpoint interval. Return the last iterates as ``x0``, ``x1``, etc."""
    iterates = ranks.drop("app")
    page = F.col("to_page").alias("page")
    updates = [
        1 + damping * F.sum(F.col("share") * F.col(f"x{step}"))
        for step in range(_EXTRAPOLATION_STEPS)
    ]
    prev_iterates = [
        F.expr(f"max(if(share = 0, x{step}, NULL)) AS x{step}")
        for step in range(_EXTRAPOLATION_STEPS)
    ]
    for _ in range(_STEPS_PER_CHECKPOINT - _EXTRAPOLATION_STEPS):
        iterates = join_links(iterates).groupBy(page).agg(updates[0].alias("x0"))
    for step, update in enumerate(updates, 1):
        iterates = (
            join_links(iterates)
            .groupBy(page)
            .agg(*prev_iterates[:step], update.alias(f"x{step}"))
        )
    return iterates.join(ranks.select("page", "app"), "page")


def _compute_extrapolation_weights(
    inner_products: list[float], is_plain: bool
) -> list[float]:
    """Compute iterate weights that sum to 1 and minimise the norm of the weighted sum of their deltas.

    ``inner_products`` is the upper triangle of the deltas' Gram matrix. If ``is_plain``, skip
    extrapolation and put all the weight on the last iterate.
    """
    gram = np.zeros((_EXTRAPOLATION_STEPS, _EXTRAPOLATION_STEPS))
    gram[np.triu_indices_from(gram)] = inner_products
    if is_plain:
        return np.eye(len(gram))[-1].tolist()
    norms = np.sqrt(gram.diagonal())
    cosines = (gram + np.triu(gram, 1).T) / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-13 * np.eye(len(gram)), 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _find_anchors(pages: DataFrame, links: DataFrame, root_url: str) -> DataFrame:
    """Map each ``page`` to its nearest upstream junction (``anchor``) and its distance from it (``offset``).

    Pointer jumping doubles the distance covered in each pass. Pages whose predecessor chain ends in a
    cycle with no junction are unreachable and are omitted.
    """
    predecessors = (
        links.groupBy("to_page")
        .agg(F.when(F.min("page") == F.max("page"), F.min("page")))
        .toDF("page", "entry")
    )
    sole_predecessor = F.when(F.col("url") != root_url, F.col("entry"))
    anchors = pages.join(predecessors, "page", "left").select(
        "page",
        F.coalesce(sole_predecessor, "page").alias("anchor"),
        sole_predecessor.isNotNull().cast("int").alias("offset"),
        sole_predecessor.isNull().alias("is_final"),
    )
    state = IterationState(pages.sparkSession, "anchors")
    prev_num_unresolved = math.inf
    anchors = state.advance(anchors)
    while (
        0
        < (num_unresolved := anchors.filter("NOT is_final").count())
        < prev_num_unresolved
    ):
        next_anchors = anchors.toDF("anchor", "next_anchor", "further", "is_final")
        jumped = lookup_join(
            anchors.filter("NOT is_final").drop("is_final"), next_anchors, ["anchor"]
        )
        jumped = jumped.select(
            "page", "next_anchor", F.col("offset") + F.col("further"), "is_final"
        )
        anchors = state.advance(anchors.filter("is_final").union(jumped))
        prev_num_unresolved = num_unresolved
    return anchors.filter("is_final").drop("is_final")
