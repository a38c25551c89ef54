"""Merges of a batch into a table state.

Parquet has no MERGE statement, so each merge is a function from the current
state and a batch to the next state; the caller commits it as a new table
version.  Keys are compared null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkyard.operators.latest import first_per_key, latest_per_key


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Rows of both sides have equal keys; nulls are equal to each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str],
           keep_newer: bool = False) -> DataFrame:
    """Insert new keys and replace every value column of existing ones.

    Within the batch the row with the greatest ``order_by`` wins.  Keys absent
    from the batch keep their rows.  With ``keep_newer`` a batch row replaces a
    stored one only if its ``order_by`` is not older, so late arrivals never
    overwrite newer data.
    """
    batch = batch.select(*target.columns)
    if keep_newer:
        tagged = target.withColumn("_src", F.lit(0)).unionByName(batch.withColumn("_src", F.lit(1)))
        return latest_per_key(tagged, keys, [*order_by, "_src"]).drop("_src")
    fresh = latest_per_key(batch, keys, order_by)
    kept = target.join(fresh, same_keys(target, fresh, keys), "left_anti")
    return kept.unionByName(fresh)


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Insert only keys not yet present; the first row written wins, also within the batch."""
    batch = batch.select(*target.columns)
    # Known keys go first: where most are known, few rows are left to compare with each other.
    new = batch.join(target, same_keys(batch, target, keys), "left_anti")
    return target.unionByName(first_per_key(new, keys, order_by))


def update_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Merge rows keyed once per side: matched keys take ``update_cols`` from the batch
    and keep every other column from the target; unmatched rows pass through whole."""
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in target.columns], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}").eqNullSafe(F.col(f"b_{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(b, cond, "full_outer")
    both = F.col("_in_t").isNotNull() & F.col("_in_b").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_b").isNotNull(), F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(both | F.col("_in_b").isNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c))
    return joined.select(*out)


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], tracked: Sequence[str] | None = None,
                partial: bool = False) -> DataFrame:
    """What turns ``before`` into ``after``, both keyed: the columns of ``after``, ``change`` and ``old``.

    ``change`` is inserted, updated (a ``tracked`` column differs, by default any) or removed;
    rows that stay as they are are left out.  ``old`` is the former row.  Removed rows show
    their former values.  With ``partial``, keys absent from ``after`` stay instead of being removed.
    """
    columns = after.columns
    compared = [c for c in (tracked or columns) if c not in keys]
    old = before.select(F.struct(*columns).alias("old"))
    new = after.select(F.struct(*columns).alias("new"))
    same = None
    for key in keys:
        equal = F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
        same = equal if same is None else same & equal
    both = old.join(new, same, "right" if partial else "full_outer")
    differs = ~F.struct(*[F.col(f"new.{c}") for c in compared]).eqNullSafe(F.struct(*[F.col(f"old.{c}") for c in compared]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").when(differs, "updated")
    marked = both.withColumn("change", change).where(F.col("change").isNotNull())
    row = F.coalesce("new", "old")
    return marked.select(*[row[c].alias(c) for c in columns], "change", "old")


def beside_stored(stored: DataFrame, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick=F.max) -> DataFrame:
    """One of ``rows`` per key, the latest by ``order_by``, with the other columns of its ``stored`` row as ``old``.

    ``change`` is inserted if nothing is stored for the key, else updated.  With ``pick=F.min`` the first row is
    taken.  Both tables are grouped together, so that each is dealt out once; a join after picking would deal out
    the picked rows anew, as its null-safe keys are not those of the grouping.
    """
    others = [c for c in rows.columns if c not in keys and c not in order_by]
    old = F.struct(*[c for c in stored.columns if c not in keys])
    sides = stored.select(*keys, old.alias("old"), F.lit(None).alias("new")).union(
        rows.select(*keys, F.lit(None).alias("old"), F.struct(*order_by, *others).alias("new")))
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), pick("new").alias("new")).where(F.col("new").isNotNull())
    change = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return both.select(*[F.col(c if c in keys else f"new.{c}").alias(c) for c in rows.columns], change.alias("change"), "old")
