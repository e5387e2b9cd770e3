"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tickweave.plans.sizing import aggregate_for_skew_join
from tickweave.plans.workspace import pin_coalesced


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes do not get a row of their own.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = pin_coalesced(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = pin_coalesced(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(minima, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        edges.join(_find_min_neighbours(edges), "high")
        .select(explode(array("high", "low")).alias("high"), col("least").alias("low"))
        .filter(col("high") != col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
