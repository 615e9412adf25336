"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.llm.rows import aggregate_for_skew_join
from pickcast.workspace import checkpointed, release_checkpoints


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the minimum node of its component.

    ``edges`` has columns ``high`` and ``low``, with ``high > low``. Each step halves long paths and never increases
    the edge count. Neighbours are aggregated rather than collected, so nodes may have arbitrarily high degree.
    """
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = checkpointed(_small_star(_large_star(edges)))
        release_checkpoints(previous_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = edges.join(_get_min_neighbours(edges), "high")
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return (
        node_degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
    )
