"""Connected components of a large graph by alternating star contractions.

Every round replaces links by links to the smallest neighbour: first at all
larger neighbours of a node, then at all smaller ones. The graph ends as one
star per component around its smallest node, after a number of rounds that
grows with the logarithm of the longest path. A node's smallest neighbour is
a pre-aggregated minimum, and links meet it in a plain equi-join whose hot
keys adaptive execution can split, so a node with very many links does not
burden one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.common import hold


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``low``, the smallest of a node and its others."""
    low = (links.groupBy("node").agg(F.min("other").alias("low"))
           # The sum is no plain column, so the join deals this side out anew
           # and may split a node that has very many links.
           .select((F.col("node") + F.lit(0)).alias("node"),
                   F.least("node", "low").alias("low")))
    return links.join(low, "node")


def _state(pairs: DataFrame):
    """A checksum that tells whether a round changed the links."""
    return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``links`` holds two columns of ids of one integer type, in any direction
    and possibly repeated; rows with a null or with twice the same id link
    nothing. The component is the smallest id reachable. An empty input gives
    an empty result.
    """
    a, b = links.columns
    pairs = hold(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    seen = _state(pairs)
    while True:
        both = pairs.union(pairs.select("other", "node"))
        large = (_with_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        joined = _with_smallest(large)
        small = (joined.select(F.explode(F.array(
                     F.struct(F.col("node"), F.col("low").alias("other")),
                     F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("x"))
                 .select("x.*").where(F.col("node") != F.col("other")).distinct())
        pairs = hold(small)
        state = _state(pairs)
        if state == seen:
            return pairs.select("node", F.col("other").alias("component"))
        seen = state
