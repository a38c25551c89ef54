"""Streaming ingest into staging tables.

A feed is read with ``readStream`` and every micro-batch is merged into a
staging table from ``foreachBatch``; progress lives in the checkpoint location
and data is always written before Spark records a batch as done.  Two kinds of
target keep replays harmless:

* a partitioned table (:func:`stream_into_partitions`): each batch rewrites only
  the partitions its keys fall in, and merging a replayed batch again gives the
  same rows;
* a :class:`~forkyard.sources.tables.VersionedTable` (:func:`stream_into`):
  batch ``n`` reads version ``n`` and writes version ``n + 1``, so a replay
  recomputes the same version; used where other state (a cursor) must move in
  step with the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forkyard.functions.time import ntz
from forkyard.operators.incremental import CURSOR_SCHEMA, advance
from forkyard.operators.latest import latest_per_key
from forkyard.plans.staging import DELIVERY_STATE, START_TS, delivery_objects, envelope
from forkyard.schemas import ENVELOPE, FEEDS
from forkyard.sources.tables import VersionedTable, new_work_folder, read_partitioned, upsert_partitions

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def feed_stream(spark: SparkSession, folder: str, name: str, max_files: int = 1000) -> DataFrame:
    """A feed of ``folder`` as a stream of its parquet files, with the declared schema.

    The feed may be one file or a folder of part files; the pattern in the path finds both.
    ``max_files`` bounds a micro-batch, so the first one does not take in the whole history.
    """
    reader = spark.readStream.schema(FEEDS[name]).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_into(stream: DataFrame, table: VersionedTable, merge: Merge, checkpoint: str,
                on_commit: Callable[[DataFrame, int], None] | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Start merging micro-batches of ``stream`` into ``table``.

    ``on_commit(batch, version)`` runs after a version is written, for
    bookkeeping that must follow the data, such as saving a cursor.
    """
    if table.latest_version() is None:
        table.commit(table.read(), 0, note="empty")

    def apply(batch: DataFrame, batch_id: int) -> None:
        base = table.read(batch_id)
        table.commit(merge(base, batch), batch_id + 1, note=f"batch {batch_id}")
        if on_commit is not None:
            on_commit(batch, batch_id + 1)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_into_partitions(stream: DataFrame, path: str, schema: T.StructType, keys: list[str],
                           order_by: list[str], partition: Column, checkpoint: str,
                           prepare: Callable[[DataFrame], DataFrame] = lambda b: b, keep_newer: bool = False,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start upserting micro-batches into the partitioned table at ``path``.

    Each batch rewrites only the partitions its keys fall in.  A batch that
    Spark replays after a failure is merged again with the same result, since
    the merge keeps the latest row per key.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, path, prepare(batch), keys, order_by, partition, schema, keep_newer=keep_newer)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty outbox streamed into staging, upserted on id per micro-batch into id-range partitions."""
    from forkyard.plans.staging import outbox_partition

    root = new_work_folder(spark, "stream-outbox")
    schema = FEEDS["bonus_events"]
    run_to_end(stream_into_partitions(
        feed_stream(spark, folder, "bonus_events"), f"{root}/staging", schema, ["id"], ["event_ts"],
        outbox_partition(), f"{root}/checkpoint", prepare=lambda b: b.where(F.col("id") > -1)))
    return read_partitioned(spark, f"{root}/staging", schema)


def order_envelopes(batch: DataFrame) -> DataFrame:
    """A micro-batch of order documents as envelopes, latest version per order."""
    docs = batch.where(F.col("update_ts") > ntz(START_TS))
    return envelope(latest_per_key(docs, ["_id"], ["update_ts"]))


def stream_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents streamed into the envelope table, latest version per order kept; a late,
    older version never replaces a newer one."""
    from forkyard.plans.staging import id_prefix_partition

    root = new_work_folder(spark, "stream-orders")
    run_to_end(stream_into_partitions(
        feed_stream(spark, folder, "order_docs"), f"{root}/staging", ENVELOPE, ["object_id"], ["update_ts"],
        id_prefix_partition(), f"{root}/checkpoint", prepare=order_envelopes, keep_newer=True))
    return read_partitioned(spark, f"{root}/staging", ENVELOPE)


def delivery_partition() -> Column:
    """Staging partition of a delivery: the month of its order time, part of the staging key."""
    return F.date_format("update_ts", "yyyy-MM")


def delivery_ingest(spark: SparkSession, stream: DataFrame, root: str, resume: bool = False,
                    after_data: Callable[[int], None] | None = None,
                    ) -> tuple[StreamingQuery, Callable[[], DataFrame], VersionedTable]:
    """Start (or, with ``resume``, restart) the delivery ingest under ``root``.

    Each micro-batch is upserted into staging on ``(object_id, update_ts)``,
    rewriting only the order-month partitions it touches (a later fetch wins,
    an older one is ignored); then the order-time cursor of batch ``n`` is saved
    as version ``n + 1``, computed from version ``n``, so a replayed batch saves
    the same cursor.  ``after_data(version)`` runs between the data write and
    the cursor save.  Returns the query, a reader of the staged rows and the
    cursor table.
    """
    path = f"{root}/staging"
    cursors = VersionedTable(spark, f"{root}/cursor", CURSOR_SCHEMA, new=not resume)
    if cursors.latest_version() is None:
        cursors.commit(cursors.read(), 0, note="empty")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = delivery_objects(batch.where(F.col("order_ts") >= ntz(START_TS)))
        upsert_partitions(spark, path, rows, ["object_id", "update_ts"], ["fetched_at"], delivery_partition(),
                          DELIVERY_STATE, keep_newer=True)
        version = batch_id + 1
        if after_data is not None:
            after_data(version)
        state = cursors.read(version - 1)
        cursors.commit(advance(state, "deliveries_origin_to_stg", batch, "order_ts"), version)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return query, lambda: read_partitioned(spark, path, DELIVERY_STATE), cursors


def stream_ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """API delivery rows streamed into staging on ``(delivery_id, order_ts)``."""
    root = new_work_folder(spark, "stream-deliveries")
    query, staged, _ = delivery_ingest(spark, feed_stream(spark, folder, "delivery_api"), root)
    run_to_end(query)
    return staged().select("object_id", "update_ts", "object_value")
