"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node that has a lower neighbour, with the lowest one."""
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of every linked node's component: ``node``, ``component``.

    ``links`` has two columns of node numbers, in any order and with repeats.  In
    each round every node hands its higher neighbours, then its lower ones, over to
    the lowest node that it knows, until all of a component's nodes hang on its
    smallest.  The rounds grow with the logarithm of a component's width.  Minima
    are taken before the shuffle, so a node with very many links is no burden, and
    each round is checkpointed in the shared folder, which survives lost executors.
    Links with a null end or from a node to itself are ignored; without links the
    result is empty.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = edges.checkpoint()
    before = _summary(edges)
    while before[0]:
        # Higher neighbours of a node go to the lowest of its lower neighbours, or stay with the node.
        lowest = _lowest(edges).withColumnRenamed("high", "low")
        edges = edges.join(lowest, "low", "left").select("high", F.coalesce("lowest", "low").alias("low")).distinct()
        # Lower neighbours of a node go to the lowest one of them.
        lowest = _lowest(edges)
        edges = edges.join(lowest, "high").select(
            F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
        )
        edges = edges.distinct().checkpoint()
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
