"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic rather than linear in the length of a path. Salted joins spread the edges
of high-degree nodes over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from daypanel.operators.skew import salted_join
from daypanel.sources.storage import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = salted_join(edges, materialize(min_neighbours), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = salted_join(edges, min_neighbours, ["high"])
    return joined_df.select(node.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    nodes = nodes.agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("hangs")
    )
    return nodes.filter(col("hangs") & (col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves are omitted from the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges).distinct())
    return edges.toDF("node", "component")
