"""Slowly changing dimensions.

Type 2 histories are built from observations ``(key, ts, tracked values)``.
A new version starts wherever the tracked values differ, null-safely, from the
previous observation of the key, so A -> B -> A gives three versions.

Finding those change points is a per-key scan in time order.  To keep one busy
key from landing whole in a single task it runs in two steps: first inside
hourly buckets of each key, in parallel, keeping only the rows where the value
changes within the bucket; then over the surviving rows of the key, which are
at most the number of changes plus the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkyard.functions.time import OPEN_END, ntz
from forkyard.operators.merge import row_changes, same_keys


def change_points(obs: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str], sign: str | None = None) -> DataFrame:
    """Rows that start a run of equal values, per key in ``ts`` order.

    Returns ``keys, ts, values``.  Observations with equal key and time
    collapse to one; when they disagree the greatest value is taken, so the
    outcome does not depend on input order.  With a ``sign`` column, an
    observation counts if it came (1) more often than it was withdrawn (-1).
    """
    packed = F.struct(*[F.col(v) for v in values])
    bucket = [*keys, "_day", "_hour"]
    # Dealt out by bucket once, for the instants as well as for the scan of each bucket.
    signs = [sign] if sign else []
    bucketed = obs.select(*keys, ts, *values, *signs, F.to_date(ts).alias("_day"), F.hour(ts).alias("_hour")).repartition(*bucket)
    if sign:
        bucketed = bucketed.groupBy(*bucket, ts, *values).agg(F.sum(sign).alias("_n")).where("_n > 0")
    per_instant = bucketed.groupBy(*bucket, ts).agg(F.max(packed).alias("_v"))
    in_bucket = Window.partitionBy(*bucket).orderBy(ts)
    local = per_instant.withColumn("_prev", F.lag("_v").over(in_bucket)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_v"))
    )
    per_key = Window.partitionBy(*keys).orderBy(ts)
    starts = local.withColumn("_prev", F.lag("_v").over(per_key)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_v"))
    )
    return starts.select(*keys, ts, *[F.col(f"_v.{v}").alias(v) for v in values])


def versions(starts: DataFrame, keys: Sequence[str], start: str, first_from: Column | None = None,
             end: Column | None = None) -> DataFrame:
    """Number run starts 1, 2, ... per key and give each a half-open validity interval.

    ``active_from`` is the run start, except that ``first_from`` (evaluated on
    the first version's row) may move the first version back.  ``active_to``
    is the next version's start, or ``end`` (2099-12-31) for the open one.
    """
    end = ntz(OPEN_END) if end is None else end
    w = Window.partitionBy(*keys).orderBy(start)
    out = starts.withColumn("version", F.row_number().over(w)).withColumn(
        "active_to", F.coalesce(F.lead(start).over(w), end)
    )
    active_from = F.col(start)
    if first_from is not None:
        active_from = F.when(F.col("version") == 1, first_from).otherwise(F.col(start))
    return out.withColumn("active_from", active_from)


def history(obs: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str],
            first_from: Column | None = None) -> DataFrame:
    """A complete Type 2 history: ``keys, version, values, active_from, active_to``."""
    starts = change_points(obs, keys, ts, values)
    out = versions(starts, keys, ts, first_from)
    return out.select(*keys, "version", *values, "active_from", "active_to")


def revise_history(stored: DataFrame, observations: DataFrame, touched: DataFrame, keys: Sequence[str], ts: str,
                   values: Sequence[str], sign: str | None = None) -> DataFrame:
    """Changes to stored Type 2 versions after observations came or were withdrawn, however late.

    ``stored`` holds ``keys, started, values, ended``.  ``touched`` names the keys to revise
    and, as ``since``, the earliest time at which an observation of theirs came or went.
    ``observations`` are all that now count for these keys from then on; earlier ones do no
    harm, and with a ``sign`` withdrawn ones may be among them (see :func:`change_points`).
    Versions that started before ``since`` stay, the last of them open to a new end,
    and only what follows is built again.  Returns version rows with a ``change``: inserted,
    updated or removed.
    """
    columns = [*keys, "started", *values, "ended"]
    revised = touched.select(*keys, "since")

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(revised, same_keys(rows, revised, keys)).select(*[rows[c] for c in rows.columns], "since")

    held = of_touched(stored.select(*columns))
    later = held.where(F.col("started") >= F.col("since")).select(*columns)
    before = held.where(F.col("started") < F.col("since")).groupBy(*keys).agg(
        F.max(F.struct("started", *values, "ended")).alias("last")
    ).select(*keys, *[F.col(f"last.{c}").alias(c) for c in columns if c not in keys])
    signs = [sign] if sign else []
    seen = of_touched(observations.select(*keys, ts, *values, *signs)).where(F.col(ts) >= F.col("since"))
    # The last version that stays counts as an observation, so an equal one goes on with it.
    seen = seen.select(*keys, F.col(ts).alias("started"), *values, *signs).unionByName(
        before.select(*keys, "started", *values, *[F.lit(1).alias(name) for name in signs]))
    fresh = versions(change_points(seen, keys, "started", values, sign), keys, "started")
    fresh = fresh.select(*keys, "started", *values, F.col("active_to").alias("ended"))
    return row_changes(before.unionByName(later), fresh, [*keys, "started"]).drop("old")


def scd2_merge(hist: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str,
               values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Merge timed changes into an existing Type 2 history.

    Closed versions are left alone.  For each key the open version and the
    accepted changes are chained in time order; a change not later than the
    open version's ``active_from`` is rejected.  Returns ``(history, rejected)``
    where ``rejected`` holds the refused change rows with a ``reason``.
    """
    open_end = ntz(OPEN_END)
    opened = hist.where(F.col("active_to") == open_end).select(
        *keys, F.col("active_from").alias("_open_from"), F.col("version").alias("_open_version")
    )
    tagged = changes.select(*keys, ts, *values).join(opened, list(keys), "left")
    late = F.col("_open_from").isNotNull() & (F.col(ts) <= F.col("_open_from"))
    rejected = tagged.where(late).select(*keys, ts, *values, F.lit("not_after_open_version").alias("reason"))
    accepted = tagged.where(~late | F.col("_open_from").isNull()).select(*keys, ts, *values)

    # The open version takes part as an observation at its start, so a change
    # equal to it continues the version instead of opening a new one.
    open_obs = hist.where(F.col("active_to") == open_end).select(
        *keys, F.col("active_from").alias(ts), *values
    )
    starts = change_points(open_obs.unionByName(accepted), keys, ts, values)
    new = starts.join(opened, list(keys), "left").where(
        F.col("_open_from").isNull() | (F.col(ts) > F.col("_open_from"))
    )
    w = Window.partitionBy(*keys).orderBy(ts)
    new = new.select(
        *keys,
        (F.coalesce(F.col("_open_version"), F.lit(0)) + F.row_number().over(w)).alias("version"),
        *values,
        F.col(ts).alias("active_from"),
        F.lit(None).cast("timestamp_ntz").alias("active_to"),
        F.lit(True).alias("_new"),
    )
    old = hist.select(*keys, "version", *values, "active_from", "active_to", F.lit(False).alias("_new"))
    both = old.unionByName(new)
    wk = Window.partitionBy(*keys).orderBy("active_from", "version")
    nxt = F.lead("active_from").over(wk)
    recomputed = F.when(F.col("_new") | (F.col("active_to") == open_end), F.coalesce(nxt, open_end)).otherwise(
        F.col("active_to")
    )
    merged = both.withColumn("active_to", recomputed).drop("_new")
    return merged, rejected


def scd1_classify(target: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Type 1 merge with an ``action`` per key: new, changed, unchanged or kept.

    ``target`` and ``batch`` hold one row per key.  Tracked values come from the
    batch for new, changed and unchanged keys and from the target for kept
    ones; comparison is exact and null-safe.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked], F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in tracked], F.lit(True).alias("_in_b"))
    j = t.join(b, list(keys), "full_outer")
    same = None
    for c in tracked:
        e = F.col(f"_t_{c}").eqNullSafe(F.col(f"_b_{c}"))
        same = e if same is None else same & e
    action = (
        F.when(F.col("_in_t").isNull(), F.lit("new"))
        .when(F.col("_in_b").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    vals = [
        F.when(F.col("_in_b").isNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in tracked
    ]
    return j.select(*keys, *vals, action.alias("action"))


def apply_snapshot(hist: DataFrame, snapshot: DataFrame, keys: Sequence[str], values: Sequence[str],
                   effective: Column) -> tuple[DataFrame, DataFrame]:
    """Merge a full snapshot (no times of its own) into a Type 2 history as of ``effective``.

    The effective time is an argument, never the clock, so a rerun with the
    same snapshot and time gives the same history.  Keys absent from the
    snapshot keep their versions.
    """
    timed = snapshot.select(*keys, *values).withColumn("_effective", effective.cast("timestamp_ntz"))
    return scd2_merge(hist, timed, keys, "_effective", values)
