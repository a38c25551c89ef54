"""The written warehouse equals the read-side queries, and a replay changes nothing."""

import os

import pytest
from forkyard.plans import queries
from forkyard.plans.warehouse import Warehouse
from forkyard.sources.feeds import Feeds


def test_events_may_start_with_any_json_white_space(spark):
    from forkyard.functions.json import parse_bonus_transactions

    # Made-up event values.
    value = '{"order_id": "a", "product_payments": []}'
    rows = spark.createDataFrame([(start + value,) for start in ("", " ", "\n", "\t\r\n")] + [("\n[1]",)], "event_value string")
    reasons = [r["reason"] for r in parse_bonus_transactions(rows).collect()]
    assert reasons == [None] * 4 + ["malformed_json"]


def test_parsed_outbox_can_be_written_once_for_several_builds(spark, data_dir):
    feeds = Feeds.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    first = Warehouse(feeds, materialize=("usable_transactions",))
    written = first.usable_transactions
    assert written.inputFiles() and not set(written.inputFiles()) & set(feeds.bonus_events.inputFiles())
    assert written.count() == Warehouse(feeds).bonus_transactions.where("reason is null").count()
