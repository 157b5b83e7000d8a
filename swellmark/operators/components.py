"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    directed_edges = _contract_edges(
        edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    )
    while not _has_converged(directed_edges):
        directed_edges = _contract_edges(_small_star(_large_star(directed_edges)))
    return directed_edges


def local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for edges held in memory by a single task."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInPandas(_batches_to_stars, edges.schema).distinct())


def _batches_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of edges with star graphs that have the same connectivity.

    This map-side combine reduces the number of iterations.
    """
    for edges in batches:
        endpoints, nodes = pd.factorize(edges.to_numpy().ravel(), sort=True)
        roots = local_roots(endpoints[::2], endpoints[1::2], len(nodes))
        yield pd.DataFrame({"node": nodes, "root": nodes[roots]}).query("node != root")


def _symmetrize_edges(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.selectExpr(
        "stack(2, node, root, root, node) as (centre, other)"
    )


def _has_converged(directed_edges: DataFrame) -> bool:
    """Check whether the edges form stars, meaning every node with a smaller neighbour has degree 1."""
    neighbour_stats = (
        _symmetrize_edges(directed_edges)
        .groupBy("centre")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return neighbour_stats.where("least < centre and degree > 1").isEmpty()


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours.

    Edges must point from the larger ``node`` to the smaller ``root``.
    """
    min_neighbours = directed_edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return directed_edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    Edges must point from the larger ``node`` to the smaller ``root``.
    """
    min_neighbours = directed_edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return directed_edges.join(min_neighbours, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )
