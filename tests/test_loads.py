"""Staging laws: capped runs, streams and one uncapped load give the same tables."""

import os

import pytest

from forkyard.plans import staging
from forkyard.plans.checks import history_overlap_check
from forkyard.sources.feeds import read_feed
from forkyard.sources.tables import new_work_folder, read_partitioned
from forkyard.schemas import ENVELOPE
from forkyard.streaming import ingest
from tests.compare import rows_of_spark


def test_capped_order_runs_equal_one_load(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    docs = read_feed(spark, path, "order_docs")
    root = new_work_folder(spark, "test-catch-up")
    reports = staging.catch_up_documents(spark, docs, root, limit=700)
    assert reports[-1].rows == 0 and len(reports) > 3
    assert sum(r.rows for r in reports) == docs.count()
    staged = read_partitioned(spark, f"{root}/staging", ENVELOPE)
    assert rows_of_spark(staged) == rows_of_spark(staging.stg_orders(spark, path))


def test_streams_equal_staging(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    assert rows_of_spark(ingest.stream_ingest_orders(spark, path)) == rows_of_spark(staging.stg_orders(spark, path))
    assert rows_of_spark(ingest.stream_ingest_bonus_events(spark, path)) == rows_of_spark(
        staging.stg_bonus_events(spark, path))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_stream_equals_staging(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert rows_of_spark(ingest.stream_ingest_deliveries(spark, path)) == rows_of_spark(
        staging.stg_deliveries(spark, path))


def test_histories_have_no_gaps_or_overlaps(spark, data_dir):
    assert history_overlap_check(spark, os.path.join(data_dir, "odd")).count() == 0


def test_capped_outbox_runs_rewrite_only_touched_partitions(spark, data_dir):
    from forkyard.sources.tables import read_partitioned

    path = os.path.join(data_dir, "odd")
    events = read_feed(spark, path, "bonus_events")
    root = new_work_folder(spark, "test-outbox")
    reports = staging.catch_up_outbox(spark, events, root, limit=500)
    assert reports[-1].rows == 0 and sum(r.rows for r in reports) == events.count()
    staged = read_partitioned(spark, f"{root}/staging", events.schema)
    assert rows_of_spark(staged) == rows_of_spark(staging.stg_bonus_events(spark, path))


@pytest.mark.parametrize("name", ["bonus_events", "order_docs"])
def test_capped_runs_read_the_feed_a_fixed_number_of_times(spark, data_dir, name):
    feed = read_feed(spark, os.path.join(data_dir, "sf0.001"), name)
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(frame.num_rows)
            yield frame

    rows = feed.count()
    load = staging.catch_up_outbox if name == "bonus_events" else staging.catch_up_documents
    reports = load(spark, feed.mapInArrow(counted, feed.schema), new_work_folder(spark, "test-reads"), limit=rows // 12)
    assert len(reports) > 10 and sum(r.rows for r in reports) == rows
    assert read.value <= 4 * rows


def test_stopped_capped_load_keeps_finished_runs(spark, data_dir, monkeypatch):
    path = os.path.join(data_dir, "odd")
    docs = read_feed(spark, path, "order_docs")
    root = new_work_folder(spark, "test-stopped-runs")
    save = staging.CappedLoad.save

    def stop_at_third(load, cursor, run, merged=False):
        if run == 3:
            raise RuntimeError("stopped")
        save(load, cursor, run, merged)

    with monkeypatch.context() as patched:
        patched.setattr(staging.CappedLoad, "save", stop_at_third)
        with pytest.raises(RuntimeError):
            staging.catch_up_documents(spark, docs, root, limit=700)
    load = staging.document_load(spark, root)
    done = docs.where(docs["update_ts"] <= load.saved().cursor)
    assert done.count() >= 1400
    assert rows_of_spark(load.table()) == rows_of_spark(staging.staged_documents(done))
    staging.catch_up_documents(spark, docs, root, limit=700, resume=True)
    staged = read_partitioned(spark, f"{root}/staging", ENVELOPE)
    assert rows_of_spark(staged) == rows_of_spark(load.table()) == rows_of_spark(staging.stg_orders(spark, path))


def test_partitioned_upsert_equals_plain_upsert(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from forkyard.operators.merge import upsert
    from forkyard.sources.tables import read_partitioned, upsert_partitions

    schema = "k bigint, v string, ts timestamp_ntz"
    first = spark.createDataFrame([(i, "a", dt.datetime(2024, 1, 1)) for i in range(0, 40)], schema)
    second = spark.createDataFrame([(i, "b", dt.datetime(2024, 1, 2)) for i in range(30, 45)]
                                   + [(31, "old", dt.datetime(2023, 1, 1))], schema)
    root = new_work_folder(spark, "test-partitioned")
    part = F.floor(F.col("k") / 10).cast("bigint")
    touched = [upsert_partitions(spark, f"{root}/t", b, ["k"], ["ts"], part, first.schema)
               for b in (first, second)]
    assert touched == [4, 2]
    want = upsert(upsert(first.limit(0), first, ["k"], ["ts"]), second, ["k"], ["ts"])
    assert rows_of_spark(read_partitioned(spark, f"{root}/t", first.schema)) == rows_of_spark(want)


@pytest.mark.parametrize("stopped_before", ["_commit_partitions"])
def test_stopped_upsert_keeps_stored_rows(spark, monkeypatch, stopped_before):
    import datetime as dt

    from pyspark.sql import functions as F

    from forkyard.sources import tables

    schema = "k bigint, v string, ts timestamp_ntz"
    first = spark.createDataFrame([(i, "a", dt.datetime(2024, 1, 1)) for i in range(10)], schema)
    second = spark.createDataFrame([(3, "b", dt.datetime(2024, 1, 2))], schema)
    path = f"{new_work_folder(spark, 'test-stopped')}/t"
    part = F.floor(F.col("k") / 100)

    def load(batch):
        return tables.upsert_partitions(spark, path, batch, ["k"], ["ts"], part, first.schema)

    def stop(*_):
        raise RuntimeError("stopped")

    load(first)
    with monkeypatch.context() as patched:
        patched.setattr(tables, stopped_before, stop)
        with pytest.raises(RuntimeError):
            load(second)
    assert rows_of_spark(read_partitioned(spark, path, first.schema)) == rows_of_spark(first)
    load(second)
    load(second)  # running the batch once more changes nothing
    want = first.where("k <> 3").unionByName(second)
    assert rows_of_spark(read_partitioned(spark, path, first.schema)) == rows_of_spark(want)


def test_feed_stored_as_folder_streams_like_one_file(spark, data_dir):
    import os

    from forkyard.sources.feeds import read_feed
    from forkyard.streaming.ingest import stream_ingest_bonus_events

    folder = os.path.join(data_dir, "sf0.001")
    parts = new_work_folder(spark, "test-parts")
    read_feed(spark, folder, "bonus_events").repartition(5).write.parquet(f"{parts}/bonus_events.parquet")
    one, many = (rows_of_spark(stream_ingest_bonus_events(spark, where)) for where in (folder, parts))
    assert one and one == many
