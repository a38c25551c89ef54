"""The stored warehouse: carried on from new rows, it equals one built from all of them."""

import contextlib
import datetime as dt
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from forkyard.functions.time import ntz
from forkyard.operators.merge import beside_stored
from forkyard.operators.scd import change_points, history, revise_history
from forkyard.plans.refresh import CURSORS, StoredWarehouse
from forkyard.plans.warehouse import Warehouse
from forkyard.sources.feeds import Feeds
from forkyard.sources.store import MOST_FOLDERS, StoredTable, TableStore
from forkyard.sources.tables import new_work_folder
from tests.compare import diff, rows_of_spark
from tests.test_edge_cases import C1, R1
from tests.test_edge_cases import feeds as small_feeds

TABLES = ("dim_users", "dim_restaurants", "dim_couriers", "dim_products", "dim_timestamps", "dim_orders", "dim_deliveries",
          "fct_product_sales", "fct_order_deliveries", "settlement_report", "courier_ledger")
SURROGATES = ("user_key", "restaurant_key", "courier_key", "product_key", "timestamp_key")


def _equal_whole_build(stored, feeds):
    whole = Warehouse(feeds)
    for name in TABLES:
        want = getattr(whole, name).drop(*SURROGATES)
        got = stored.table(name).select(*want.columns)
        assert not diff(rows_of_spark(got), rows_of_spark(want)), name


def test_second_run_reads_new_rows_only_and_equals_a_whole_build(spark, data_dir):
    feeds = Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    cut = ntz(dt.datetime(2024, 3, 1))
    early = {name: getattr(feeds, name).where(F.col(column) < cut) for name, column in CURSORS.items() if column != "id"}
    late = {name: getattr(feeds, name).where(F.col(column) >= cut) for name, column in CURSORS.items() if column != "id"}
    root = new_work_folder(spark, "test-refresh")
    first = StoredWarehouse(spark, root).refresh(feeds.replace(**early))
    assert first["fct_product_sales"].inserted and not first["fct_product_sales"].updated
    # Another session goes on from the saved cursors; the old rows are not there to be read again.
    stored = StoredWarehouse(spark, root)
    stored.refresh(feeds.replace(**late))
    _equal_whole_build(stored, feeds)
    again = StoredWarehouse(spark, root).refresh(feeds)
    assert not any(c.inserted or c.updated or c.removed for c in again.values())


def test_waiting_orders_and_corrected_ones(spark):
    """An OPEN order is known once a finished order has its time; a restaurant may come after its orders."""
    restaurants = [("r1", "Dacha", "2024-01-01 00:00:00")]
    opened = ("a1", "2024-03-01 12:00:00", "OPEN", "r1", [("p1", "100.00", 2)], "2024-03-01 12:01:00")
    closed = ("b2", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 13:00:00")
    early = ("c3", "2024-03-02 09:00:00", "CLOSED", "r2", [("p2", "70.00", 1)], "2024-03-02 10:00:00")
    now_closed = (*opened[:2], "CLOSED", *opened[3:5], "2024-03-01 15:00:00")
    whole = small_feeds(spark, [opened, early, closed], [*restaurants, ("r2", "Later", "2024-03-05 00:00:00")])
    stored = StoredWarehouse(spark, new_work_folder(spark, "test-waiting"), marts=("settlement_report",))
    first = stored.load(order_docs=small_feeds(spark, [opened, early], restaurants).order_docs, bonus_events=whole.bonus_events,
                        restaurant_docs=small_feeds(spark, [opened], restaurants).restaurant_docs, user_docs=whole.user_docs)
    assert first["dim_orders"].inserted == 0 and stored.table("fct_product_sales").count() == 0
    second = stored.load(order_docs=small_feeds(spark, [closed], restaurants).order_docs, restaurant_docs=whole.restaurant_docs)
    assert second["dim_orders"].inserted == 3
    for name in ("fct_product_sales", "settlement_report"):
        assert rows_of_spark(stored.table(name)) == rows_of_spark(getattr(Warehouse(whole), name))
    third = stored.load(order_docs=small_feeds(spark, [now_closed], restaurants).order_docs)
    assert (third["dim_orders"].updated, third["fct_product_sales"].inserted, third["settlement_report"].updated) == (1, 0, 1)


def test_history_does_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    seen = [(key, start + dt.timedelta(hours=rng.randint(0, 40)), rng.choice(["A", "B", None])) for key in ("k", None, "m") for _ in range(25)]
    seen = list({row[:2]: row for row in seen}.values())
    rng.shuffle(seen)
    rows = "key string, ts timestamp_ntz, name string"
    stored = spark.createDataFrame([], "key string, started timestamp_ntz, name string, ended timestamp_ntz")
    counted = []
    for step, (add, withdraw) in enumerate([(30, 0), (20, 5), (len(seen), 8)]):
        new, seen = seen[:add], seen[add:]
        gone, counted = counted[:withdraw], counted[withdraw:] + new
        touched = spark.createDataFrame(new + gone, rows).groupBy("key").agg(F.min("ts").alias("since"))
        changes = revise_history(stored, spark.createDataFrame(counted, rows), touched, ["key"], "ts", ["name"]).collect()
        held = {(r.key, r.started): r for r in stored.collect()}
        for r in changes:
            if r.change == "removed":
                del held[r.key, r.started]
            else:
                assert ((r.key, r.started) in held) == (r.change == "updated")
                held[r.key, r.started] = r
        stored = spark.createDataFrame([(r.key, r.started, r.name, r.ended) for r in held.values()], stored.schema)
        want = history(spark.createDataFrame(counted, rows), ["key"], "ts", ["name"])
        assert rows_of_spark(stored) == rows_of_spark(want.select("key", "active_from", "name", "active_to")), step


def test_a_load_that_stops_changes_nothing(spark):
    tables = {"t": StoredTable("id string, n int", ("id",), "substring(id, 1, 1)")}
    root = new_work_folder(spark, "test-store")

    def rows(*values):
        return spark.createDataFrame(values, "id string, n int, change string")

    store = TableStore(spark, root, tables)
    store.change("t", rows(("a1", 1, "inserted"), ("a2", 1, "inserted"), ("b1", 1, "inserted"), (None, 1, "inserted")))
    assert store.counts["t"].inserted == 4
    store.cursors["t"] = 7
    store.commit()
    before = dict(store.folders["t"])
    store.change("t", rows(("a1", 2, "updated"), ("a2", None, "removed")))
    assert sorted(tuple(r) for r in store.read("t").where("id is not null").collect()) == [("a1", 2), ("b1", 1)]
    assert store.folders["t"]["pb"] == before["pb"] and store.folders["t"]["pa"] != before["pa"]
    stopped = TableStore(spark, root, tables)  # nothing was committed
    assert stopped.cursors == {"t": 7} and stopped.read("t").count() == 4
    stopped.change("t", rows(("b1", None, "removed"), (None, None, "removed")))
    stopped.commit()
    assert sorted(r.id for r in TableStore(spark, root, tables).read("t").collect()) == ["a1", "a2"]


def test_new_rows_join_a_partition_without_rewriting_it(spark):
    store = TableStore(spark, new_work_folder(spark, "test-store-added"), {"t": StoredTable("id string, n int", ("id",), "substring(id, 1, 1)")})

    def load(*rows):
        store.change("t", spark.createDataFrame(rows, "id string, n int, change string"))
        store.commit()
        return store.folders["t"]["pa"]

    first = load(("a1", 1, "inserted"))
    assert load(("a2", 1, "inserted"))[:1] == first and len(store.folders["t"]["pa"]) == 2
    # A replaced row needs a new copy of its partition, and so does one spread over many folders.
    assert len(load(("a1", 2, "updated"), ("a3", 1, "inserted"))) == 1
    counts = [len(load((f"a{n}", 1, "inserted"))) for n in range(4, 4 + MOST_FOLDERS)]
    assert max(counts) == MOST_FOLDERS and counts[-1] == 1
    assert sorted(tuple(r) for r in store.read("t").collect()) == sorted([("a1", 2), *((f"a{n}", 1) for n in range(2, 4 + MOST_FOLDERS))])


def test_changes_beside_stored_rows_deal_out_each_table_once(spark):
    columns = "key string, ts int, name string"
    stored = spark.createDataFrame([("a", 1, "x"), (None, 1, "x"), ("b", 5, "x")], columns)
    rows = spark.createDataFrame([("a", 2, "y"), ("a", 3, None), (None, 2, "z"), ("c", 1, "n"), ("c", 1, "m")], columns)
    latest = beside_stored(stored, rows, ["key"], ["ts"])
    assert {(r.key, r.ts, r.name, r.change, r.old and r.old.name) for r in latest.collect()} == {
        ("a", 3, None, "updated", "x"), (None, 2, "z", "updated", "x"), ("c", 1, "n", "inserted", None)}
    first = beside_stored(stored, rows, ["key"], ["ts"], F.min)
    assert {(r.key, r.ts, r.name) for r in first.collect()} == {("a", 2, "y"), (None, 2, "z"), ("c", 1, "m")}
    with io.StringIO() as plan, contextlib.redirect_stdout(plan):
        beside_stored(stored, rows, ["key"], ["ts"]).explain()
        assert plan.getvalue().count("Exchange hashpartitioning") == 1 and "Join" not in plan.getvalue()


def test_rows_are_not_dealt_out_again_for_their_files(spark):
    store = TableStore(spark, new_work_folder(spark, "test-store-direct"), {"t": StoredTable("id string, n int", ("id",), "substring(id, 1, 1)")})
    rows = spark.createDataFrame([(f"{'ab'[n % 2]}{n}", n, "inserted") for n in range(8)], "id string, n int, change string").repartition(2, "n")
    store.change("t", rows)
    # Each task wrote its own rows of both partitions.
    tasks = rows.select(F.spark_partition_id()).distinct().count()
    assert len({re.search("part-([0-9]+)", file).group(1) for file in store.read("t").inputFiles()}) == tasks == 2
    store.rewrite("t", store.read("t", {"pa"}).where("n > 0"), {"pa"})
    assert sorted(r.n for r in store.read("t").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_withdrawn_observations_start_no_version(spark):
    start = dt.datetime(2024, 1, 1)
    seen = [("k", start, "A", 1), ("k", start + dt.timedelta(hours=1), "B", 1), ("k", start + dt.timedelta(hours=1), "B", -1),
            ("k", start + dt.timedelta(hours=2), "A", 1), (None, start, "C", 1)]
    rows = spark.createDataFrame(seen, "key string, ts timestamp_ntz, name string, sign int")
    assert {tuple(r) for r in change_points(rows, ["key"], "ts", ["name"], "sign").collect()} == {("k", start, "A"), (None, start, "C")}


def test_waiting_deliveries_are_only_written_when_they_change(spark):
    orders = [("o1", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 13:00:00")]
    deliveries = [("d1", "o1", "c1", "2024-03-01 12:30:00", 5, "3.50", "2024-03-02 00:00:00")]
    source = small_feeds(spark, orders, R1, C1, deliveries)
    stored = StoredWarehouse(spark, new_work_folder(spark, "test-waiting-deliveries"), marts=())
    stored.load(delivery_api=source.delivery_api)
    waiting = stored.store.folders["waiting_deliveries"]
    stored.load(order_docs=source.order_docs, restaurant_docs=source.restaurant_docs, user_docs=source.user_docs)
    assert waiting and stored.store.folders["waiting_deliveries"] == waiting
    assert stored.load(courier_api=source.courier_api)["fct_order_deliveries"].inserted == 1
    assert stored.store.read("waiting_deliveries").isEmpty()
    # Here the courier comes first and the order last.
    stored = StoredWarehouse(spark, new_work_folder(spark, "test-waiting-orders"), marts=())
    stored.load(delivery_api=source.delivery_api, courier_api=source.courier_api)
    last = stored.load(order_docs=source.order_docs, restaurant_docs=source.restaurant_docs, user_docs=source.user_docs)
    assert last["fct_order_deliveries"].inserted == 1 and stored.store.read("waiting_deliveries").isEmpty()
