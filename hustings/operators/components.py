"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and in practice the number of iterations is roughly logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hustings.operators.joins import salted_join
from hustings.sources.scratch import IterationCheckpointer


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its lowest node id. That lowest node itself is omitted."""
    oriented = links.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.materialize(oriented.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.materialize(
            _small_star(_large_star(edges), sample_from=edges)
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the lowest of them."""
    joined = salted_join(
        edges,
        _lowest_neighbours(edges),
        ["high"],
        spread_by="low",
        sample_from=sample_from,
    )
    other_endpoint = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined.select(
        other_endpoint.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
