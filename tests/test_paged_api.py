"""The paged API source reads every page once, in parallel stripes, and fails on fetch errors.

Pages are saved responses written by the test from the small courier feed.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forkyard.sources.feeds import read_feed
from forkyard.sources.paged_api import read_paged_api


def save_pages(objects, size, folder):
    for k in range(0, len(objects), size):
        with open(os.path.join(folder, f"page-{k // size}.json"), "w", encoding="utf-8") as f:
            json.dump(objects[k:k + size], f, ensure_ascii=False)


def test_every_object_is_read_once(spark, data_dir):
    couriers = read_feed(spark, os.path.join(data_dir, "sf0.001"), "courier_api").select("_id", "name")
    objects = [{"_id": r["_id"], "name": r["name"]} for r in couriers.orderBy("_id", "name").collect()]
    folder = tempfile.mkdtemp(prefix="pages-")
    save_pages(objects, 3, folder)
    raw = read_paged_api(spark, fetcher="forkyard.sources.paged_api:saved_pages", pages_dir=folder,
                         page_size=3, partitions=4)
    parsed = raw.select(F.from_json("object_value", "_id string, name string").alias("o")).select("o.*")
    assert sorted(map(tuple, parsed.collect())) == sorted((o["_id"], o["name"]) for o in objects)
    assert raw.select("page").distinct().count() == -(-len(objects) // 3)


def test_a_failing_fetch_fails_the_read(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="pages-"), "absent")
    with pytest.raises(Exception, match="no saved pages"):
        read_paged_api(spark, fetcher="forkyard.sources.paged_api:saved_pages", pages_dir=missing,
                       partitions=2).collect()


def test_jdbc_reads_split_the_id_range_past_the_cursor():
    from forkyard.sources.jdbc import after_id_query, id_range_options

    assert after_id_query("stg.outbox", 41) == "(SELECT * FROM stg.outbox WHERE id > 41) AS batch"
    assert id_range_options(41, 1000, 8) == {"partitionColumn": "id", "lowerBound": "42", "upperBound": "1001",
                                             "numPartitions": "8"}
    assert id_range_options(-1, -1, 8)["numPartitions"] == "1"


def test_json_exports_read_with_the_declared_schema(spark, data_dir):
    from forkyard.sources.feeds import read_json_export

    folder = tempfile.mkdtemp(prefix="export-")
    users = read_feed(spark, os.path.join(data_dir, "odd"), "user_docs")
    users.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(folder)
    back = read_json_export(spark, folder, "user_docs")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, users.collect()), key=repr)
