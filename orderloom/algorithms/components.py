"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from orderloom.algorithms.skew import salted_join
from orderloom.session import checkpoint, checkpoint_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. Edges need `low` < `high`."""
    edges, edge_count = checkpoint_and_count(edges.select("low", "high"))
    while not _is_star_forest(edges):
        # Neither step increases the number of edges, so the initial count stays an upper bound.
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, edge_count)), edge_count)
        )
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (`node`, `neighbour`) rows."""
    return edges.selectExpr("stack(2, low, high, high, low) as (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return node_stats.filter("lowest < node and degree > 1").isEmpty()


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = salted_join(edges, min_neighbours, ["low"], "left", at_most=max_edges)
    return joined_df.select(coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = salted_join(edges, min_neighbours, ["high"], at_most=max_edges)
    return joined_df.selectExpr(
        "lowest as low", "if(low = lowest, high, low) as high"
    ).distinct()
