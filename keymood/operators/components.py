"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of steps grows
with the logarithm of a component's size rather than with its diameter, and no step adds edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.operators.salting import HotKeys
from keymood.session import materialize, replace_materialized


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` in an edge list with its `root`, the smallest node in its component."""
    cols = (src_col, dst_col)
    edges = materialize(
        df.select(F.greatest(*cols).alias("high"), F.least(*cols).alias("low")).filter(
            "high > low"
        )
    )
    while not _is_forest_of_stars(edges):
        hot_low_keys = HotKeys(edges, ["low"])
        hot_high_keys = HotKeys(edges, ["high"])
        edges = replace_materialized(
            edges, _small_star(_large_star(edges, hot_low_keys), hot_high_keys)
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if it has one."""
    joined = hot_keys.join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "left"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = hot_keys.join(edges, _min_neighbours(edges))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
