"""Surrogate keys.

A dimension row's key is a hash of its business key and version number.  It
is the same on every rerun and partitioning, needs no sequence or driver-side
counter, and can be recomputed in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = "\u001f"


def surrogate_key(*cols: Column | str) -> Column:
    """Hex SHA-256 of the columns' text, joined by a unit separator."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(_SEP, *parts), 256)
