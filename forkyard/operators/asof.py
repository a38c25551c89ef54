"""Point-in-time joins against Type 2 dimensions.

A fact row matches the version of its key whose half-open interval
``[active_from, active_to)`` holds the fact's time, so at the instant of a
change only the new version matches.  The key equality lets Spark plan an
ordinary hash or sort-merge join with the interval test as a residual filter,
never a range or cartesian join.  Dimensions are small next to facts; when the
measured size is under the broadcast threshold, adaptive execution broadcasts
them, otherwise the join stays a shuffle join whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_as_of(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], ts: str,
               how: str = "inner", active_from: str = "active_from", active_to: str = "active_to") -> DataFrame:
    """Join ``facts`` to the ``dim`` version valid at ``facts[ts]``.

    ``on`` pairs a fact column with a dimension column.  Column names of the
    two sides must not clash.
    """
    cond = None
    for f_col, d_col in on:
        c = facts[f_col] == dim[d_col]
        cond = c if cond is None else cond & c
    cond = cond & (dim[active_from] <= facts[ts]) & (facts[ts] < dim[active_to])
    return facts.join(dim, cond, how)
