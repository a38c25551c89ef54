"""Couriers and deliveries staged from saved API pages equal those staged from the feeds."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forkyard.operators.incremental import CURSOR_SCHEMA
from forkyard.plans import api_staging, staging
from forkyard.plans.api_staging import load_couriers, load_deliveries
from forkyard.sources.feeds import read_feed
from forkyard.sources.tables import VersionedTable, new_work_folder, read_partitioned
from tests.compare import rows_of_spark
from tests.test_paged_api import save_pages

SAVED = {"fetcher": "forkyard.sources.paged_api:saved_pages", "page_size": "50"}
FETCHED = dt.datetime(2025, 1, 1)


def objects(frame):
    return [json.loads(r["object_value"]) for r in frame.collect()]


def test_pages_stage_like_the_feed(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    root, folder = new_work_folder(spark, "test-api"), tempfile.mkdtemp(prefix="pages-")
    want = staging.stg_deliveries(spark, path)
    save_pages(objects(want.orderBy("update_ts")), 50, folder)
    for _ in range(2):  # the second run starts from the saved cursor and changes nothing
        assert rows_of_spark(load_deliveries(spark, root, FETCHED, pages_dir=folder, **SAVED)) == rows_of_spark(want)
    folder = tempfile.mkdtemp(prefix="pages-")
    want = staging.stg_couriers(spark, path)
    save_pages(objects(want), 50, folder)
    assert rows_of_spark(load_couriers(spark, root, FETCHED, pages_dir=folder, **SAVED)) == rows_of_spark(want)


def test_failed_page_changes_neither_table_nor_cursor(spark, data_dir):
    root, folder = new_work_folder(spark, "test-api"), tempfile.mkdtemp(prefix="pages-")
    rows = objects(staging.stg_deliveries(spark, os.path.join(data_dir, "sf0.001")).orderBy("update_ts"))
    save_pages(rows[:60], 50, folder)
    before = rows_of_spark(load_deliveries(spark, root, FETCHED, pages_dir=folder, **SAVED))
    save_pages(rows, 50, folder)
    with open(os.path.join(folder, "page-2.json"), "w") as page:
        page.write("[")  # made up: an answer that broke off
    with pytest.raises(Exception):
        load_deliveries(spark, root, FETCHED, pages_dir=folder, **SAVED)
    save_pages(rows, 50, folder)
    after = load_deliveries(spark, root, FETCHED, pages_dir=folder, **SAVED)
    assert sum(before.values()) == 60 and after.count() == len(rows)


def test_staged_json_is_as_written_here(spark):
    from forkyard.schemas import FEEDS

    # Made-up rows.
    at = dt.datetime(2024, 5, 1, 12, 30, 15, 250000)
    restaurants = spark.createDataFrame([{"_id": "r1", "name": "Café", "update_ts": at}], FEEDS["restaurant_docs"])
    [row] = staging.staged_documents(restaurants).collect()
    assert (row["object_id"], row["update_ts"]) == ("r1", at)
    found = json.loads(row["object_value"])
    assert (found["_id"], found["name"], found["update_ts"]) == ("r1", "Café", "2024-05-01 12:30:15")
    assert list(found) == sorted(FEEDS["restaurant_docs"].fieldNames())
    users = spark.createDataFrame(
        [{"_id": "u1", "name": None, "login": "a", "update_ts": at},
         {"_id": "u1", "name": "Old", "login": "a", "update_ts": at - dt.timedelta(days=1)}], FEEDS["user_docs"])
    [row] = staging.staged_documents(users).collect()
    assert json.loads(row["object_value"]) == {
        "_id": "u1", "login": "a", "name": None, "update_ts": "2024-05-01 12:30:15"}
    couriers = spark.createDataFrame([("c1", "Ann", at), ("c1", "Anna", at + dt.timedelta(days=1))],
                                     FEEDS["courier_api"])
    assert [tuple(r) for r in staging.staged_couriers(couriers).collect()] == [("c1", '{"_id":"c1","name":"Anna"}')]


def test_capped_loads_go_on_from_the_saved_cursor(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    events, docs = (read_feed(spark, path, name) for name in ("bonus_events", "order_docs"))
    root = new_work_folder(spark, "test-resume")
    half = events.approxQuantile("id", [0.5], 0)[0]
    first = staging.catch_up_outbox(spark, events.where(F.col("id") <= half), f"{root}/a", limit=400)
    second = staging.catch_up_outbox(spark, events, f"{root}/a", limit=400, resume=True)
    assert second[0].run_no == 1 and second[0].cursor_after > first[-1].cursor_after
    assert sum(r.rows for r in first + second) == events.count()
    first = staging.catch_up_documents(spark, docs, f"{root}/b", limit=500)
    [again] = staging.catch_up_documents(spark, docs, f"{root}/b", limit=500, resume=True)
    assert (again.rows, again.cursor_after) == (0, first[-1].cursor_after)


def test_only_whole_loads_of_saved_pages_count(spark):
    """Responses made up for the test, most of them broken in one way."""
    at = dt.datetime(2024, 1, 1)
    good = [(0, 200, '[{"_id": "c1", "name": "A", "x": 1.10}, {"_id": "c2", "name": null}]'), (1, 200, "[]"), (2, 500, None)]
    loads = {
        "whole": good,
        "gap": [(0, 200, '[{"_id": "g", "name": "G"}]'), (2, 200, "[]")],
        "endless": [(0, 200, '[{"_id": "g", "name": "G"}]')],
        "status": [(0, 200, '[{"_id": "g", "name": "G"}]'), (1, 500, "[]")],
        "cut": [(0, 200, '[{"_id": "g", "name": "G"}, {"_id"'), (1, 200, "[]")],
        "object": [(0, 200, '{"_id": "g"}'), (1, 200, "[]")],
        "no id": [(0, 200, '[{"_id": "g"}, {"_id": null}]'), (1, 200, "[]")],
        "later": [(0, 200, '[{"_id": "c1", "name": "B"}, {"_id": "c1", "name": "C"}]'), (0, 200, '[{"_id": "c3"}]'), (1, 200, "[]")],
    }
    rows = [(f"{name}{i}", name, page, at + dt.timedelta(days=n), status, body)
            for n, (name, pages) in enumerate(loads.items()) for i, (page, status, body) in enumerate(pages)]
    root = new_work_folder(spark, "test-saved-pages")
    pages = spark.createDataFrame(rows, api_staging.SAVED_PAGES)
    for _ in range(2):  # staging them again changes nothing
        staged = {r.object_id: json.loads(r.object_value) for r in api_staging.stage_courier_pages(spark, root, pages).collect()}
        assert staged == {"c1": {"_id": "c1", "name": "C"}, "c2": {"_id": "c2", "name": None}, "c3": {"_id": "c3"}}
    # An older response arriving later replaces nothing.
    api_staging.stage_courier_pages(spark, root, pages.where("load_id = 'whole'"))
    again = read_partitioned(spark, f"{root}/couriers", api_staging.COURIER_STATE)
    assert '"C"' in again.where("object_id = 'c1'").first().object_value


def test_saved_delivery_pages_move_the_cursor_only_when_whole(spark):
    """Responses made up for the test."""
    def pages(load, ts, end):
        body = f'[{{"delivery_id": "d-{load}", "order_ts": "{ts}", "tip_sum": null, "sum": 12345678901234567890.10}}]'
        rows = [(f"{load}0", load, 0, dt.datetime(2024, 1, 1), 200, body), (f"{load}1", load, 1, dt.datetime(2024, 1, 1), *end)]
        return spark.createDataFrame(rows, api_staging.SAVED_PAGES)

    root = new_work_folder(spark, "test-saved-deliveries")
    cursors = VersionedTable(spark, f"{root}/deliveries-cursor", CURSOR_SCHEMA)
    first = api_staging.stage_delivery_pages(spark, root, pages("a", "2024-01-01 10:00:00.000001", (200, "[]"))).collect()
    assert [(r.object_id, r.update_ts) for r in first] == [("d-a", dt.datetime(2024, 1, 1, 10, 0, 0, 1))]
    assert json.loads(first[0].object_value, parse_float=Decimal) == {
        "delivery_id": "d-a", "order_ts": "2024-01-01 10:00:00.000001", "tip_sum": None, "sum": Decimal("12345678901234567890.1")}
    failed = api_staging.stage_delivery_pages(spark, root, pages("b", "2024-02-01 10:00:00.000000", (None, None))).collect()
    assert failed == first and cursors.read().first().last_loaded_ts == first[0].update_ts
