"""A bounded, repeatable sample of documents for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, id_col: str, size: int, seed: int = 0) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of their ids, so the same ones each time.

    Ids alone are ordered; texts and other columns follow only for the chosen ones,
    of which there are no more than ``size``.  Rows with a null id are never chosen;
    an id that occurs several times brings all its rows.
    """
    ids = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("chosen"))
    ids = ids.orderBy(F.xxhash64(F.lit(seed), "chosen"), "chosen").limit(size).distinct()
    return rows.join(F.broadcast(ids), F.col(id_col) == F.col("chosen"), "left_semi")
