"""Connected components of a graph given by its links, as a distributed contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.frames import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give the two ends of every link, and all that other links join to them, one label.

    ``links`` has two columns of the same type; links from a node to itself or with a null
    end say nothing. Returns ``node`` and ``label`` for each node that has a link; the label
    is one of the component's nodes.

    Each round every node chooses, from itself and its neighbours, the one that comes first
    in a random order, and nodes with the same choice become one. A random order shortens
    long chains as fast as it empties dense groups, so a few rounds leave no link; they are
    counted in the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = cut_lineage(links.distinct())
    labels = None
    turn = 0
    while labels is None or not links.isEmpty():
        turn += 1
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        choice = cut_lineage(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                             .select(F.col("a").alias("node"), F.least(rank("a"), "best")["node"].alias("next")))
        if labels is None:
            labels = choice.withColumnRenamed("next", "label")
        else:
            labels = cut_lineage(
                labels.join(choice.withColumnsRenamed({"node": "label"}), "label", "left")
                .select(labels["node"], F.coalesce("next", "label").alias("label")))
        links = cut_lineage(
            links.join(choice.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
            .join(choice.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels
