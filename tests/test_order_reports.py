"""Order reports on tiny made-up orders, worked by hand."""

import datetime as dt
import random
from decimal import Decimal as D

from forkyard.operators.quantiles import exact_quantiles
from forkyard.plans.order_reports import retention, status_times

ORDERS = ("_id string, update_ts timestamp_ntz, restaurant struct<id string>, user struct<id string>, date timestamp_ntz, "
          "final_status string, cost decimal(14,2), statuses array<struct<status string, dttm timestamp_ntz>>")


def at(seconds):
    return dt.datetime(2024, 3, 30, 23, 0) + dt.timedelta(seconds=seconds)


def test_quantiles_equal_sorted_values(spark):
    random.seed(5)
    groups = {"a": [D(random.randrange(9_000_000)).scaleb(-6) for _ in range(999)],
              None: [D(7)] * 40 + [D("7.000001")] * 41, "one": [D("-0.5")]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v decimal(18,6)")
    got = {r.k: tuple(r)[1:] for r in exact_quantiles(rows, ["k"], "v", [50, 95, 100]).collect()}
    want = {}
    for k, vs in groups.items():
        ordered = sorted(vs)
        want[k] = (len(vs), *[ordered[-(-len(vs) * p // 100) - 1] for p in (50, 95, 100)], ordered[-1])
    assert got == want


def test_status_times(spark):
    def order(key, updated, restaurant, statuses):
        return (key, at(updated), (restaurant,), None, None, None, None, statuses)

    log = [("COOKING", at(10)), ("OPEN", at(0)), (None, at(5)), ("COOKING", at(40)), ("OPEN", None), ("OPEN", at(70.000001)),
           ("CLOSED", at(100))]
    orders = spark.createDataFrame([
        order("o1", 0, "r1", [("OPEN", at(0)), ("CLOSED", at(9999))]),  # replaced by a newer version
        order("o1", 1, "r1", log), order("o1", 1, "r1", log),
        order("o2", 1, None, [("OPEN", at(0)), ("CLOSED", at(0))]),
        order("o3", 1, "r1", None), order("o4", 1, "r1", []),
    ], ORDERS)
    assert sorted(map(tuple, status_times(orders).collect()), key=str) == sorted([
        ("r1", "OPEN", 2, D("10"), D("29.999999"), D("29.999999")),
        ("r1", "COOKING", 1, D("60.000001"), D("60.000001"), D("60.000001")),
        (None, "OPEN", 1, D("0"), D("0"), D("0")),
    ], key=lambda r: str((*r[:3], *[D(x).quantize(D("0.000001")) for x in r[3:]])))


def test_retention(spark):
    def order(key, user, date, status="CLOSED", cost="10.00", updated=0):
        return (key, at(updated), None, (user,), date and dt.datetime.fromisoformat(date), status, cost and D(cost), None)

    orders = spark.createDataFrame([
        order("o1", "a", "2023-12-31 23:59:59"), order("o2", "a", "2024-01-01 00:00:00", cost=None),
        order("o3", "b", "2023-12-01 00:00:00"), order("o3", "b", "2023-12-01 00:00:00"),
        order("o4", "b", "2023-11-01 00:00:00"), order("o4", "b", "2023-11-01 00:00:00", "CANCELLED", updated=1),
        order("o5", "c", "2024-01-05 00:00:00"), order("o6", None, "2024-01-05 00:00:00"), order("o7", "a", None),
    ], ORDERS)
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert sorted(map(tuple, retention(orders).collect())) == [
        (december, 0, 2, 2, 2, D("20.00")), (december, 1, 2, 1, 1, D("0.00")), (january, 0, 1, 1, 1, D("10.00"))]
