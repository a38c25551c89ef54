"""Laws of the generic operators on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from forkyard.functions.time import OPEN_END
from forkyard.operators.incremental import after_id, after_timestamp
from forkyard.operators.merge import insert_missing, update_columns, upsert
from forkyard.operators.scd import change_points, history, scd1_classify, scd2_merge
from forkyard.plans.warehouse import tier_percent

T0 = dt.datetime(2024, 1, 1)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def brute_force_history(rows):
    """Versions per key by a plain scan in time order: (key, version, value, from, to)."""
    out = []
    for key in sorted({k for k, _, _ in rows}):
        seq = sorted({(t, v) for k, t, v in rows if k == key}, key=lambda x: (x[0], x[1] is not None, x[1]))
        per_instant = {}
        for t, v in seq:
            per_instant[t] = v  # the greatest value at an instant wins
        starts, prev = [], object()
        for t in sorted(per_instant):
            v = per_instant[t]
            if v != prev:
                starts.append((t, v))
                prev = v
        for i, (t, v) in enumerate(starts):
            end = starts[i + 1][0] if i + 1 < len(starts) else OPEN_END
            out.append((key, i + 1, v, t, end))
    return sorted(out)


def test_history_matches_brute_force_across_hour_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", "hot"]:
        n = 400 if key == "hot" else 30
        for _ in range(n):
            rows.append((key, ts(rnd.randrange(0, 200) + rnd.random()), rnd.choice(["A", "B", None])))
    rows += [("a", ts(5), "A"), ("a", ts(5), "A")]  # exact repeats
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    got = sorted(tuple(r) for r in history(df, ["k"], "t", ["v"]).collect())
    assert got == brute_force_history(rows)


def test_a_to_b_to_a_gives_three_versions(spark):
    df = spark.createDataFrame([("r", ts(1), "A"), ("r", ts(2), "B"), ("r", ts(30), "A"), ("r", ts(31), "A")],
                               "k string, t timestamp_ntz, v string")
    got = [(r.v, r.t) for r in change_points(df, ["k"], "t", ["v"]).orderBy("t").collect()]
    assert got == [("A", ts(1)), ("B", ts(2)), ("A", ts(30))]


def test_scd2_merge_equals_history_built_at_once(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randrange(5)}", ts(rnd.randrange(0, 500)), rnd.choice(["A", "B", "C"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    cut = ts(250)
    hist = history(df.where(F.col("t") < cut), ["k"], "t", ["v"])
    merged, rejected = scd2_merge(hist, df.where(F.col("t") >= cut), ["k"], "t", ["v"])
    whole = history(df, ["k"], "t", ["v"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    assert rejected.count() == 0


def test_scd2_merge_rejects_changes_not_after_open_version(spark):
    hist = spark.createDataFrame([("r", 1, "A", ts(10), OPEN_END)],
                                 "k string, version int, v string, active_from timestamp_ntz, active_to timestamp_ntz")
    changes = spark.createDataFrame([("r", ts(10), "B"), ("r", ts(5), "C"), ("r", ts(20), "B")],
                                    "k string, t timestamp_ntz, v string")
    merged, rejected = scd2_merge(hist, changes, ["k"], "t", ["v"])
    assert sorted((r.v, r.active_from, r.active_to) for r in merged.collect()) == [
        ("A", ts(10), ts(20)), ("B", ts(20), OPEN_END)]
    assert rejected.count() == 2


def test_scd1_actions_are_null_safe(spark):
    target = spark.createDataFrame([("1", "Ann", "ann"), ("2", "Bob", "bob"), ("3", "Cy", "cy")],
                                   "id string, name string, login string")
    batch = spark.createDataFrame([("1", "Ann", "ann"), ("2", None, "bob"), ("4", "Di", " di")],
                                  "id string, name string, login string")
    got = {r.id: (r.action, r.name) for r in scd1_classify(target, batch, ["id"], ["name", "login"]).collect()}
    assert got == {"1": ("unchanged", "Ann"), "2": ("changed", None), "3": ("kept", "Cy"), "4": ("new", "Di")}


SCHEMA = "k string, v int, ts timestamp_ntz"


def test_upsert_latest_batch_row_wins_and_absent_keys_stay(spark):
    target = spark.createDataFrame([("a", 1, ts(1)), ("b", 1, ts(1))], SCHEMA)
    batch = spark.createDataFrame([("a", 2, ts(3)), ("a", 3, ts(2)), ("c", 9, ts(1)), ("c", 9, ts(1))], SCHEMA)
    once = upsert(target, batch, ["k"], ["ts"])
    assert sorted(map(tuple, once.collect())) == [("a", 2, ts(3)), ("b", 1, ts(1)), ("c", 9, ts(1))]
    twice = upsert(once, batch, ["k"], ["ts"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_keep_newer_ignores_late_arrivals(spark):
    target = spark.createDataFrame([("a", 5, ts(5))], SCHEMA)
    batch = spark.createDataFrame([("a", 1, ts(1)), ("b", 2, ts(2))], SCHEMA)
    got = sorted(map(tuple, upsert(target, batch, ["k"], ["ts"], keep_newer=True).collect()))
    assert got == [("a", 5, ts(5)), ("b", 2, ts(2))]


def test_insert_missing_first_write_wins(spark):
    target = spark.createDataFrame([("a", 1, ts(1))], SCHEMA)
    batch = spark.createDataFrame([("a", 7, ts(0)), ("b", 3, ts(4)), ("b", 2, ts(2))], SCHEMA)
    got = sorted(map(tuple, insert_missing(target, batch, ["k"], ["ts"]).collect()))
    assert got == [("a", 1, ts(1)), ("b", 2, ts(2))]


def test_update_columns_changes_only_listed_columns(spark):
    target = spark.createDataFrame([("a", 1, ts(1)), ("b", 2, ts(2))], SCHEMA)
    batch = spark.createDataFrame([("a", 9, ts(9)), ("c", 3, ts(3))], SCHEMA)
    got = sorted(map(tuple, update_columns(target, batch, ["k"], ["v"]).collect()))
    assert got == [("a", 9, ts(1)), ("b", 2, ts(2)), ("c", 3, ts(3))]


def test_timestamp_batches_never_split_ties(spark):
    rows = [(i, ts(i // 3)) for i in range(30)]  # three rows share every timestamp
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    cursor, seen = dt.datetime(2000, 1, 1), []
    while True:
        batch = after_timestamp(df, "ts", cursor, limit=4).collect()
        if not batch:
            break
        assert len(batch) % 3 == 0
        seen += [r.id for r in batch]
        cursor = max(r.ts for r in batch)
    assert sorted(seen) == list(range(30))


def test_id_batches_cover_the_table_once(spark):
    df = spark.range(0, 47).withColumnRenamed("id", "id")
    cursor, seen = -1, []
    while True:
        batch = [r.id for r in after_id(df, "id", cursor, 10).collect()]
        if not batch:
            break
        seen += batch
        cursor = max(batch)
    assert seen == list(range(47))


def test_tier_uses_the_exact_mean(spark):
    cases = [(D("4.00") * 3, 3, 7), (D("4.50") * 2, 2, 8), (D("4.90") * 5, 5, 10),
             (D("4.90") * 29999 + D("4.89"), 30000, 8), (D("0.00"), 1, 5)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "rate_sum decimal(14,2), deliveries bigint")
    got = [r[0] for r in df.select(tier_percent(F.col("rate_sum"), F.col("deliveries"))).collect()]
    assert got == [c for _, _, c in cases]


def test_snapshot_changes_take_effect_at_the_given_time(spark):
    from forkyard.functions.time import ntz
    from forkyard.operators.scd import apply_snapshot

    hist = spark.createDataFrame([("c1", 1, "Ivan", dt.datetime(2022, 1, 1), OPEN_END)],
                                 "k string, version int, v string, active_from timestamp_ntz, active_to timestamp_ntz")
    snap = spark.createDataFrame([("c1", "Ivan P"), ("c2", "Olga")], "k string, v string")
    merged, _ = apply_snapshot(hist, snap, ["k"], ["v"], ntz(ts(5)))
    again, _ = apply_snapshot(merged, snap, ["k"], ["v"], ntz(ts(9)))
    expected = [("c1", 1, "Ivan", dt.datetime(2022, 1, 1), ts(5)), ("c1", 2, "Ivan P", ts(5), OPEN_END),
                ("c2", 1, "Olga", ts(5), OPEN_END)]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected
