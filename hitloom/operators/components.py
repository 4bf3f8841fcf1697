"""Connected components of a graph of any size and diameter.

Large-star and small-star steps (Kiveris et al., *Connected Components in MapReduce and Beyond*,
2014) shorten paths exponentially. Between iterations, each task runs union-find on its own edges.
Larger partitions save more iterations, so the partition count is derived from the edge count.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.operators import union_find
from hitloom.operators.joins import lookup_join
from hitloom.workspace import IterationState

# Pickle this small module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(union_find)


def connected_components(
    edges: DataFrame, edges_per_task: int = union_find.MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected edges between ``node`` and ``other``.

    The root is the smallest node in the component and has no output row of its own.
    """
    state = IterationState(edges.sparkSession, "components")
    edges = checkpoint = state.advance(edges)
    while True:
        coalesced = edges.coalesce(checkpoint.count() // edges_per_task + 1)
        edges = checkpoint = state.advance(
            coalesced.mapInPandas(union_find.collapse, edges.schema)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.where(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["other"], "left").select(
        "node", F.least("other", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    sibling_edges = lookup_join(edges, min_neighbours, ["node"]).select(
        "other", "smallest"
    )
    return (
        min_neighbours.union(sibling_edges)
        .toDF("node", "other")
        .where(F.col("node") != F.col("other"))
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))
