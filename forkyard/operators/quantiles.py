"""Exact quantiles of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]) -> DataFrame:
    """For each group its size, quantiles and greatest value: ``keys``, ``n``, ``q<percent>`` and ``top``.

    A quantile is the smallest value that at least so many percent of the group's values do not
    exceed, so it is always one of them.  Values must not be NULL; keys may be.

    No group's values are gathered or sorted as a whole.  Equal values are counted first.  Then
    the whole number that each quantile starts with is found among the counts per whole number,
    and the quantile itself among the values that start with it.
    """
    values = rows.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    values = values.withColumn("whole", F.floor("value"))
    wholes = values.groupBy(*keys, "whole").agg(F.sum("times").alias("times"), F.max("value").alias("top"))
    group = Window.partitionBy(*keys)
    wholes = wholes.select(
        *keys, "whole", "times", F.sum("times").over(group).alias("n"), F.max("top").over(group).alias("top"),
        F.sum("times").over(group.orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    ).withColumn("before", F.coalesce("before", F.lit(0)))
    # The rank of a quantile is its share of the group's size, rounded up.
    ranked = wholes.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))).withColumn(
        "rank", F.expr("(n * percent + 99) div 100"))
    found = ranked.where("before < rank and rank <= before + times").select(
        *keys, "whole", "n", "top", "percent", (F.col("rank") - F.col("before")).alias("rank"))

    # Structs are equal where their fields are, NULLs included.
    place = F.struct(*keys, "whole").alias("place")
    near = values.select(place, *keys, "value", "times").join(
        found.select(place, "n", "top", "percent", "rank"), "place")
    upto = F.sum("times").over(Window.partitionBy(*keys, "percent").orderBy("value"))
    reached = near.withColumn("upto", upto).where("upto >= rank")
    return reached.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *[F.min(F.when(F.col("percent") == percent, F.col("value"))).alias(f"q{percent}") for percent in percents],
        F.max("top").alias("top"))
