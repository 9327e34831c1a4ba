"""Connected components of a graph given as a table of links, by DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import discard, stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Give every linked node the smallest node that its links reach.

    ``links`` has long columns a and b; the result has one row per node that has
    a link, with columns node and component. Links to itself or with a null end
    are left out, and repeated or reversed links count once. Large-star and
    small-star steps alternate until nothing changes: each node hands its larger,
    then its smaller neighbours to the smallest one it knows. The smallest
    neighbour is found by a partial aggregation and joined back, so a node with
    very many links is never gathered in one task.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = stored(links.where("a <> b").select(a, b).distinct(), name)
    before = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = (wide.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), "low")
                  .where("a <> low").select("a", F.col("low").alias("b")).distinct())
        last, pairs = pairs, stored(narrow, name)
        discard(last)
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(pairs.select("b", "b").distinct())
