"""Tests that compare the graph algorithms with reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from hitloom.operators import graphs
from hitloom.operators.components import connected_components
from hitloom.plans import navigation, queries
from hitloom.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows

GRAPH_SCHEMA = "app string, url string, to_url string, weight bigint"
# With two links per task, most pages of the app "shop" are hubs.
parametrize_links_per_task = pytest.mark.parametrize(
    "links_per_task", [graphs.LINKS_PER_TASK, 2]
)


@pytest.fixture(scope="module")
def links():
    rng = random.Random(3)
    pages = ["home", "goal", *"abcdefghij"]
    shop_links = {(rng.choice(pages[:-2]), rng.choice(pages)) for _ in range(30)} | {
        (page, None) for page in [*pages, "lost"]
    }
    small_app_links = [
        ("news", "x", "home", 1),
        ("news", "home", None, 2),
        ("blank", "x", None, 1),
    ]
    return [
        ("shop", *link, rng.randint(1, 9)) for link in sorted(shop_links, key=repr)
    ] + small_app_links


def adjacency_matrices(links):
    """Yield each app with its pages, weighted adjacency matrix and outgoing weight per page, including exits."""
    for app in {link[0] for link in links}:
        app_links = [link[1:] for link in links if link[0] == app]
        index = {page: i for i, page in enumerate({url for url, _, _ in app_links})}
        weights = np.zeros((len(index), len(index)))
        out_weights = np.zeros(len(index))
        for url, to_url, weight in app_links:
            out_weights[index[url]] += weight
            if to_url is not None:
                weights[index[url], index[to_url]] += weight
        yield app, list(index), weights, out_weights


def reference_pagerank(links):
    for app, pages, weights, _ in adjacency_matrices(links):
        weights[weights.sum(axis=1) == 0] = 1
        transitions = (weights / weights.sum(axis=1, keepdims=True)).T
        scores = np.linalg.solve(
            np.eye(len(pages)) - 0.85 * transitions,
            np.full(len(pages), 0.15 / len(pages)),
        )
        yield from (((app, page), score) for page, score in zip(pages, scores))


@parametrize_links_per_task
def test_page_rank_converges_to_fixed_point(spark, links, links_per_task):
    ranks = graphs.page_rank(
        spark.createDataFrame(links, GRAPH_SCHEMA), links_per_task=links_per_task
    )
    assert {(app, url): score for app, url, score in ranks.collect()} == pytest.approx(
        dict(reference_pagerank(links)), abs=1e-10
    )


def test_page_rank_query_ignores_self_loops(spark, data_dir):
    graph = collect_rows(
        navigation.navigation_graph(read_table(spark, data_dir, "tracked_events"))
    )
    expected = reference_pagerank(
        [
            (app, url, None if to_url == url else to_url, weight)
            for app, url, to_url, weight in graph
        ]
    )
    ranks = {
        (app, url): score
        for app, url, score in queries.page_rank(spark, data_dir).collect()
    }
    assert ranks == pytest.approx(dict(expected), abs=1e-9)


@parametrize_links_per_task
def test_depths_match_shortest_path_lengths(spark, links, links_per_task):
    expected = []
    for app, pages, weights, _ in adjacency_matrices(links):
        start = np.array([page == "home" for page in pages], float)
        reachable = np.array(
            [
                start @ np.linalg.matrix_power(weights, steps) > 0
                for steps in range(len(pages))
            ]
        )
        expected += [
            (app, page, int(steps.argmax()))
            for page, steps in zip(pages, reachable.T)
            if steps.any()
        ]
    assert_same_rows(
        collect_rows(
            graphs.depths(
                spark.createDataFrame(links, GRAPH_SCHEMA), "home", links_per_task
            )
        ),
        expected,
    )


def test_depth_has_no_limit(spark):
    pages = ["home", *map(str, range(2_000))]
    chain = spark.createDataFrame(
        [("shop", *link, 1) for link in pairwise([*pages, None])], GRAPH_SCHEMA
    )
    assert dict(collect_rows(graphs.depths(chain, "home"), "url", "depth")) == {
        page: n for n, page in enumerate(pages)
    }


def test_depths_prefer_shorter_branch_over_chain_and_exclude_unreachable_cycles(spark):
    chain = pairwise(["home", *"abcd", "goal", "after", None])
    cycle = pairwise("xyzx")
    branch_links = [
        ("home", "j"),
        ("j", "k"),
        ("k", "j"),
        ("goal", "k"),
        ("k", "goal"),
        ("z", "after"),
    ]
    graph = spark.createDataFrame(
        [("shop", *link, 1) for link in [*chain, *cycle, *branch_links]], GRAPH_SCHEMA
    )
    expected = {
        "home": 0,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
        "j": 1,
        "k": 2,
        "goal": 3,
        "after": 4,
    }
    assert dict(collect_rows(graphs.depths(graph, "home"), "url", "depth")) == expected


@parametrize_links_per_task
def test_hitting_probabilities_match_absorbing_markov_chain(
    spark, links, links_per_task
):
    expected = []
    for app, pages, weights, out_weights in adjacency_matrices(links):
        is_goal = np.array([page == "goal" for page in pages])
        transitions = np.where(
            is_goal[:, None], np.eye(len(pages)), weights / out_weights[:, None]
        )
        expected += [
            (app, page, float(p))
            for page, p in zip(pages, np.linalg.matrix_power(transitions, 4) @ is_goal)
        ]
    assert_same_rows(
        collect_rows(
            graphs.compute_hitting_probabilities(
                spark.createDataFrame(links, GRAPH_SCHEMA), "goal", 4, links_per_task
            )
        ),
        expected,
    )


def test_connected_components_handle_long_chains_and_hub_across_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    nodes = random.Random(5).sample([f"n{i}" for i in range(3_000)], 3_000)
    groups = [nodes[:2_000], nodes[2_000:2_002], nodes[2_002:]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *[(groups[2][0], leaf) for leaf in groups[2]],
    ]
    actual = connected_components(
        spark.createDataFrame(edges + edges[:50], "node string, other string"), 400
    )
    assert_same_rows(
        collect_rows(actual),
        [(node, min(group)) for group in groups for node in sorted(group)[1:]],
    )
