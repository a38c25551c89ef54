"""Pick one row per key: the latest version, or the first one written.

Both are aggregations, not window sorts: Spark combines rows map-side before
the shuffle, so a key that holds a large share of all rows is reduced in every
partition first instead of landing whole in one task.  Ties are broken by the
remaining columns, so the choice is deterministic and exact repeats collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in [*order_by, *others]])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_picked"))
    return picked.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` values."""
    return _pick(df, keys, order_by, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order_by`` values (first write wins)."""
    return _pick(df, keys, order_by, F.min)
