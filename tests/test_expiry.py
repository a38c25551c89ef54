"""Forgetting users in a stored warehouse, on tiny made-up feeds."""

import datetime as dt
import json

from forkyard.plans.expiry import ForgettingWarehouse
from forkyard.schemas import FEEDS
from forkyard.sources.tables import new_work_folder
from tests.compare import rows_of_spark
from tests.test_edge_cases import C1, R1, feeds

KEPT = ("dim_orders", "dim_deliveries", "fct_product_sales", "fct_order_deliveries", "settlement_report", "courier_ledger")


def test_forgotten_users_stay_forgotten_until_they_come_back(spark):
    orders = [("o1", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 13:00:00")]
    deliveries = [("d1", "o1", "c1", "2024-03-01 12:30:00", 5, "3.50", "2024-03-02 00:00:00")]
    # u1 ordered in March; u2 never ordered; u3 was updated lately.
    source = feeds(spark, orders, R1, C1, deliveries, users=[("u1", "Ann", "ann"), ("u2", "Bo", "bo")])
    recent = spark.createDataFrame([("u3", "Cy", "cy", dt.datetime(2024, 8, 1))], FEEDS["user_docs"])
    source = source.replace(user_docs=source.user_docs.unionByName(recent))
    warehouse = ForgettingWarehouse(spark, new_work_folder(spark, "test-expiry"))
    warehouse.refresh(source)
    before = {name: rows_of_spark(warehouse.table(name)) for name in KEPT}
    assert all(before.values())
    (delivery,) = warehouse.store.read("stg_deliveries").collect()

    report = {r.user_id: tuple(r)[1:] for r in warehouse.forget(source, dt.datetime(2024, 7, 1)).collect()}
    assert report == {"u1": (dt.datetime(2024, 3, 1, 12), 1, 1, 1), "u2": (dt.datetime(2023, 1, 1), 1, 0, 0)}
    warehouse.load(user_docs=source.user_docs, delivery_api=source.delivery_api)
    warehouse.check_forgotten()

    names = {r.user_id: (r.user_name, r.user_login) for r in warehouse.dim_users().collect()}
    assert names == {"u1": (None, None), "u2": (None, None), "u3": ("Cy", "cy")}
    staged = {r.object_id: json.loads(r.object_value)["name"] for r in warehouse.store.read("stg_users").collect()}
    assert staged == {"u1": None, "u2": None, "u3": "Cy"}
    (erased,) = warehouse.store.read("stg_deliveries").collect()
    assert erased.object_value == delivery.object_value.replace('"addr"', "null")
    assert {name: rows_of_spark(warehouse.table(name)) for name in KEPT} == before

    unused = {r.path for r in warehouse.store.unused_files().collect()}
    needed = {file for name in warehouse.store.folders for file in warehouse.store.read(name).inputFiles()}
    assert unused and needed and not {p.split(":", 1)[1].lstrip("/") for p in unused} & {p.split(":", 1)[1].lstrip("/") for p in needed}

    back = spark.createDataFrame([("u1", "Ann", "ann2", dt.datetime(2024, 9, 1))], FEEDS["user_docs"])
    warehouse.load(user_docs=back)
    assert warehouse.dim_users().where("user_id = 'u1'").first().user_login == "ann2"
