"""The staging layer: raw feeds loaded behind cursors into envelope tables.

Documents (orders, restaurants, users) are staged as ``(object_id,
object_value, update_ts)`` with the document as canonical JSON text; API
objects (couriers, deliveries) keep their field order; loyalty tables are
copied column for column.  Each load reads the rows past its cursor, upserts
them on the staging key and then moves the cursor, so rerunning a load or
splitting it into capped runs gives the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.functions.json import MICRO_TEXT, to_canonical_json
from forkyard.functions.time import HISTORY_START, ntz
from forkyard.operators.incremental import CURSOR_SCHEMA, Backlog, advance, after_id, after_timestamp
from forkyard.operators.latest import latest_per_key
from forkyard.operators.merge import insert_missing, upsert
from forkyard.operators.quality import enforce
from forkyard.schemas import ENVELOPE, ORDER_DOCS
from forkyard.sources.feeds import read_feed
from forkyard.sources.tables import VersionedTable, new_work_folder, no_table_yet, read_partitioned, upsert_partitions

# Cursor start of document and delivery loads, and of id loads.
START_TS = HISTORY_START
START_ID = -1

# Field order of a delivery object as the API returns it.
DELIVERY_FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum",
                   "tip_sum"]


def envelope(docs: DataFrame, id_col: str = "_id", ts_col: str = "update_ts", beside: tuple[str, ...] = ()) -> DataFrame:
    """Each document row as ``(object_id, object_value, update_ts)``; keys sorted at every depth,
    NULLs kept, timestamps as ``yyyy-MM-dd HH:mm:ss``.  Columns ``beside`` the document stay in front."""
    return docs.select(
        *beside,
        F.col(id_col).alias("object_id"),
        to_canonical_json(docs.drop(*beside).schema).alias("object_value"),
        F.col(ts_col).alias("update_ts"),
    )


def stage_documents(target: DataFrame, docs: DataFrame) -> DataFrame:
    """Upsert document rows into an envelope table; the latest ``update_ts`` of each id wins."""
    latest = latest_per_key(docs, ["_id"], ["update_ts"])
    return upsert(target, envelope(latest), ["object_id"], ["update_ts"])


def empty_envelopes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ENVELOPE)


def document_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every order document row as a staging envelope (repeats kept)."""
    return envelope(read_feed(spark, folder, "order_docs"))


def staged_documents(docs: DataFrame, cursor=START_TS) -> DataFrame:
    """A document feed staged from an empty table: rows after ``cursor``, latest per id."""
    rows = after_timestamp(docs, "update_ts", cursor)
    return stage_documents(empty_envelopes(docs.sparkSession), rows)


def _staged_documents(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return staged_documents(read_feed(spark, folder, feed))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents staged after the initial cursor: latest version per order as JSON."""
    return _staged_documents(spark, folder, "order_docs")


def stg_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant documents staged after the initial cursor, latest version per restaurant."""
    return _staged_documents(spark, folder, "restaurant_docs")


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """User documents staged after the initial cursor, latest version per user."""
    return _staged_documents(spark, folder, "user_docs")


def courier_objects(couriers: DataFrame) -> DataFrame:
    """Courier rows as API objects ``(object_id, object_value, fetched_at)``."""
    return couriers.select(
        F.col("_id").alias("object_id"),
        to_canonical_json(couriers.schema, ["_id", "name"], sort_keys=False).alias("object_value"),
        "fetched_at",
    )


def staged_couriers(couriers: DataFrame) -> DataFrame:
    objs = courier_objects(couriers)
    return latest_per_key(objs, ["object_id"], ["fetched_at"]).select("object_id", "object_value")


def stg_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers from every fetch; the latest fetch of each courier wins and none is deleted."""
    return staged_couriers(read_feed(spark, folder, "courier_api"))


def delivery_objects(deliveries: DataFrame) -> DataFrame:
    """Delivery rows as API objects keyed on ``(object_id, update_ts)``, with their fetch time."""
    return deliveries.select(
        F.col("delivery_id").alias("object_id"),
        F.col("order_ts").alias("update_ts"),
        to_canonical_json(deliveries.schema, DELIVERY_FIELDS, timestamp_format=MICRO_TEXT, sort_keys=False).alias(
            "object_value"
        ),
        "fetched_at",
    )


def stage_deliveries(target: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert delivery objects on ``(object_id, update_ts)``; a later fetch replaces an earlier one."""
    return upsert(target, delivery_objects(deliveries), ["object_id", "update_ts"], ["fetched_at"], keep_newer=True)


DELIVERY_STATE = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("update_ts", T.TimestampNTZType()),
        T.StructField("object_value", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def staged_deliveries(deliveries: DataFrame) -> DataFrame:
    d = after_timestamp(deliveries, "order_ts", START_TS, inclusive=True)
    staged = stage_deliveries(deliveries.sparkSession.createDataFrame([], DELIVERY_STATE), d)
    return staged.select("object_id", "update_ts", "object_value")


def stg_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries from the initial order-time cursor (inclusive), latest fetch per staging key."""
    return staged_deliveries(read_feed(spark, folder, "delivery_api"))


def staged_by_id(rows: DataFrame, order_by: str) -> DataFrame:
    """An id-keyed feed staged from an empty table: rows past the initial id cursor, one per id."""
    return latest_per_key(after_id(rows, "id", START_ID), ["id"], [order_by])


def stg_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty outbox past the initial id cursor, copied unchanged, one row per id."""
    return staged_by_id(read_feed(spark, folder, "bonus_events"), "event_ts")


def stg_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty user to order user map past the initial id cursor."""
    return staged_by_id(read_feed(spark, folder, "bonus_users"), "order_user_id")


def merge_insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries inserted in fetch order into a table keyed on delivery id: the first write wins."""
    d = read_feed(spark, folder, "delivery_api").select(
        "delivery_id", "order_id", "order_ts", "courier_id", "delivery_ts", "rate", "tip_sum", "fetched_at"
    )
    empty = d.limit(0)
    return insert_missing(empty, d, ["delivery_id"], ["fetched_at"])


def rank_rules() -> dict:
    return {
        "bonus_percent_negative": F.col("bonus_percent") < 0,
        "threshold_negative": F.col("min_payment_threshold") < 0,
    }


def staged_ranks(ranks: DataFrame, mode: str = "fail") -> DataFrame:
    good, _ = enforce(after_id(ranks, "id", START_ID), rank_rules(), mode=mode)
    return latest_per_key(good, ["id"], ["name"])


def stg_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty ranks past the initial id cursor with exact decimal amounts; negative amounts fail the load."""
    return staged_ranks(read_feed(spark, folder, "bonus_ranks"))


def staging_tables(feeds) -> dict[str, DataFrame]:
    """Every staging table built from one set of feeds (loaded from no state)."""
    return {
        "stg_bonus_events": staged_by_id(feeds.bonus_events, "event_ts"),
        "stg_bonus_users": staged_by_id(feeds.bonus_users, "order_user_id"),
        "stg_bonus_ranks": staged_ranks(feeds.bonus_ranks),
        "stg_orders": staged_documents(feeds.order_docs),
        "stg_restaurants": staged_documents(feeds.restaurant_docs),
        "stg_users": staged_documents(feeds.user_docs),
        "stg_couriers": staged_couriers(feeds.courier_api),
        "stg_deliveries": staged_deliveries(feeds.delivery_api),
    }


# Cursor of each staging workflow: (workflow key, staging table, cursor column, kind).
STAGING_CURSORS = (
    ("events_origin_to_stg", "stg_bonus_events", "id", "id"),
    ("users_origin_to_stg", "stg_bonus_users", "id", "id"),
    ("ranks_origin_to_stg", "stg_bonus_ranks", "id", "id"),
    ("ordersystem_orders_origin_to_stg", "stg_orders", "update_ts", "ts"),
    ("ordersystem_restaurants_origin_to_stg", "stg_restaurants", "update_ts", "ts"),
    ("ordersystem_users_origin_to_stg", "stg_users", "update_ts", "ts"),
    ("deliveries_origin_to_stg", "stg_deliveries", "update_ts", "ts"),
)


def staging_cursors(spark: SparkSession, staged: dict[str, DataFrame]) -> DataFrame:
    """The cursor state after loading the given staging tables from no state."""
    state = empty_cursors(spark)
    for key, table, col, kind in STAGING_CURSORS:
        state = advance(state, key, staged[table], col, kind)
    return state


# Declared schema of a staged order envelope when it is parsed back.
ORDER_ENVELOPE_VALUE = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField("order_items", ORDER_DOCS["order_items"].dataType),
        T.StructField("cost", T.DecimalType(14, 2)),
        T.StructField("update_ts", T.StringType()),
    ]
)


def parse_orders(envelopes: DataFrame, mode: str = "FAILFAST") -> DataFrame:
    """Staged order envelopes back to typed fields; a malformed envelope fails the job."""
    p = envelopes.select(F.from_json("object_value", ORDER_ENVELOPE_VALUE, {"mode": mode}).alias("d"))
    return p.select(
        F.col("d._id").alias("order_id"),
        F.to_timestamp_ntz(F.col("d.date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("order_ts"),
        F.col("d.final_status").alias("final_status"),
        F.col("d.user.id").alias("user_id"),
        F.col("d.restaurant.id").alias("restaurant_id"),
        F.coalesce(F.size("d.order_items"), F.lit(0)).cast("int").alias("item_count"),
        F.col("d.cost").alias("cost"),
        F.to_timestamp_ntz(F.col("d.update_ts"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("update_ts"),
    )


def parse_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order envelopes parsed back into typed order fields."""
    return parse_orders(stg_orders(spark, folder))


# ------------------------------------------------------------------ cursors


def scan_after_id(spark: SparkSession, folder: str, cursor: int = START_ID, limit: int = 15_000) -> DataFrame:
    """Next outbox batch after an id cursor: the ``limit`` smallest ids above it."""
    return after_id(read_feed(spark, folder, "bonus_events"), "id", cursor, limit)


def scan_after_timestamp(spark: SparkSession, folder: str, cursor=START_TS, limit: int = 10_000) -> DataFrame:
    """Next order-document batch after a timestamp cursor, ties at the edge kept together."""
    o = read_feed(spark, folder, "order_docs")
    return after_timestamp(o, "update_ts", cursor, limit).select("_id", "update_ts", "final_status", "date")


def scan_from_timestamp(spark: SparkSession, folder: str, cursor=dt.datetime(2024, 6, 1),
                        limit: int = 50_000) -> DataFrame:
    """Order documents from an inclusive cursor (mid-2024 by default), re-reading boundary rows."""
    o = read_feed(spark, folder, "order_docs")
    return after_timestamp(o, "update_ts", cursor, limit, inclusive=True).select(
        "_id", "update_ts", "final_status", "date"
    )


def empty_cursors(spark: SparkSession) -> DataFrame:
    return spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in CURSOR_SCHEMA])


# Staging workflows: (cursor key, feed, staged DataFrame builder, cursor column, kind).
STAGING_WORKFLOWS = (
    ("events_origin_to_stg", stg_bonus_events, "id", "id"),
    ("users_origin_to_stg", stg_bonus_users, "id", "id"),
    ("ranks_origin_to_stg", stg_bonus_ranks, "id", "id"),
    ("ordersystem_orders_origin_to_stg", stg_orders, "update_ts", "ts"),
    ("ordersystem_restaurants_origin_to_stg", stg_restaurants, "update_ts", "ts"),
    ("ordersystem_users_origin_to_stg", stg_users, "update_ts", "ts"),
    ("deliveries_origin_to_stg", stg_deliveries, "update_ts", "ts"),
)


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Cursors of every staging workflow once all feeds are loaded from no state.

    Each cursor is the largest value of the column its load filters on, taken
    over the staged rows; for deliveries that is the order time.
    """
    state = empty_cursors(spark)
    for key, staged, col, kind in STAGING_WORKFLOWS:
        state = advance(state, key, staged(spark, folder), col, kind)
    return state


DDS_WORKFLOWS = (
    ("dds_users", stg_users),
    ("dds_products", stg_orders),
    ("dds_orders", stg_orders),
    ("dds_product_sales", stg_orders),
    ("dds_deliveries", stg_deliveries),
    ("dds_order_deliveries", stg_deliveries),
)


def dds_cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Cursors of the detail loads after building from fully staged data: the largest
    ``update_ts`` (order time for deliveries) of the staged table each load reads."""
    state = empty_cursors(spark)
    for key, staged in DDS_WORKFLOWS:
        state = advance(state, key, staged(spark, folder), "update_ts", "ts")
    return state.select("workflow_key", "last_loaded_ts")


# ------------------------------------------------------------ capped catch-up


# A capped load's saved cursors: one row per finished run, and one per merge.
RUN_LOG = T.StructType([*CURSOR_SCHEMA, T.StructField("run", T.LongType()), T.StructField("merged", T.BooleanType())])


@dataclass
class RunReport:
    run_no: int
    rows: int
    cursor_after: object


# Outbox ids per staging partition: new ids land in the newest partitions, so a
# load rewrites these instead of the whole table.
OUTBOX_IDS_PER_PARTITION = 1_000_000


def outbox_partition() -> Column:
    return F.floor(F.col("id") / F.lit(OUTBOX_IDS_PER_PARTITION)).cast("bigint")


def saved_cursor(cursors: VersionedTable, workflow: str, column: str, start):
    """The value that the last finished load saved for ``workflow``, or ``start``."""
    row = cursors.read().where(F.col("workflow_key") == workflow).select(column).first()
    return start if row is None or row[0] is None else row[0]


@dataclass(frozen=True)
class CappedLoad:
    """A load that takes its feed in capped runs, each upserted into one staging table.

    A run's rows, one per key, lie in a folder of their own.  Saving the run's cursor makes them
    part of the table, where they take the place of older rows with their keys.  :meth:`merge`
    carries the finished runs into the partitions at ``root``/staging, all at once, so what a run
    costs depends on its batch and not on the size of the table.
    """

    spark: SparkSession
    root: str
    workflow: str
    column: str
    kind: str
    schema: T.StructType
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    partition: Column

    #: Runs whose rows are made ready in one go.
    AHEAD = 50

    def saved(self) -> Row:
        """The saved ``cursor``, the number of the last finished run and that of the last ``merged`` one."""
        try:
            log = self.spark.read.schema(RUN_LOG).parquet(f"{self.root}/cursor")
        except AnalysisException as err:
            if not no_table_yet(err):
                raise
            log = self.spark.createDataFrame([], RUN_LOG)
        return log.where(F.col("workflow_key") == self.workflow).agg(
            F.max(f"last_loaded_{self.kind}").alias("cursor"), F.coalesce(F.max("run"), F.lit(0)).alias("run"),
            F.coalesce(F.max(F.when(F.col("merged"), F.col("run"))), F.lit(0)).alias("merged")).first()

    def save(self, cursor, run: int, merged: bool = False) -> None:
        """Save a cursor after the data it covers: a single file, which appears whole or not at all."""
        top = self.spark.range(1, numPartitions=1).select(
            (F.lit(cursor) if self.kind == "id" else ntz(cursor)).alias(self.column))
        state = advance(empty_cursors(self.spark), self.workflow, top, self.column, self.kind)
        state.withColumns({"run": F.lit(run).cast("long"), "merged": F.lit(merged)}).write.mode("append").parquet(
            f"{self.root}/cursor")

    def runs(self, saved: Row) -> DataFrame | None:
        """The rows of the finished runs that are not merged yet, if any."""
        folders = [f"{self.root}/runs/run={run}" for run in range(saved.merged + 1, saved.run + 1)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else None

    def table(self) -> DataFrame:
        """The staging table as the last finished run left it."""
        stored, runs = read_partitioned(self.spark, f"{self.root}/staging", self.schema), self.runs(self.saved())
        return stored if runs is None else upsert(stored, runs, self.keys, self.order_by)

    def merge(self) -> None:
        saved = self.saved()
        runs = self.runs(saved)
        if runs is not None:
            upsert_partitions(self.spark, f"{self.root}/staging", runs, [*self.keys], [*self.order_by], self.partition,
                              self.schema)
            self.save(saved.cursor, saved.run, merged=True)

    def catch_up(self, feed: DataFrame, start, limit: int, stage: Callable[[DataFrame], DataFrame],
                 resume: bool) -> list[RunReport]:
        """Load ``feed`` until a run loads nothing; ``stage`` turns rows with their ``run`` into rows of the
        table, one per run and key.

        What is past the saved cursor is first written in the order of the cursor column, so the feed
        is read a fixed number of times.  The final empty run is reported and keeps the cursor.
        """
        saved = self.saved() if resume else Row(cursor=None, run=0, merged=0)
        cursor, run, reports = start if saved.cursor is None else saved.cursor, saved.run, []
        past = after_id if self.kind == "id" else after_timestamp
        backlog = Backlog(past(feed, self.column, cursor), self.column, f"{self.root}/backlog-{uuid.uuid4().hex[:12]}")
        while batches := backlog.batches(cursor, limit, self.AHEAD):
            rows = backlog.numbered(cursor, batches, "run", run + 1)
            stage(rows.repartition("run")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "run").parquet(f"{self.root}/runs")
            for count, cursor in batches:
                run += 1
                self.save(cursor, run)
                reports.append(RunReport(len(reports) + 1, count, cursor))
        self.merge()
        return [*reports, RunReport(len(reports) + 1, 0, cursor)]


def outbox_load(spark: SparkSession, root: str, schema: T.StructType) -> CappedLoad:
    return CappedLoad(spark, root, "events_origin_to_stg", "id", "id", schema, ("id",), ("event_ts",), outbox_partition())


def catch_up_outbox(spark: SparkSession, events: DataFrame, root: str, limit: int = 15_000,
                    resume: bool = False) -> list[RunReport]:
    """Load the outbox in capped runs until a run loads nothing.

    With ``resume``, go on from the cursor that an earlier call saved under ``root``.

    Each run upserts its batch into the staging table and only then saves the cursor
    at ``root``/cursor; in the end ``root``/staging holds the table (see :class:`CappedLoad`).
    """
    load = outbox_load(spark, root, events.schema)
    return load.catch_up(events, START_ID, limit, lambda rows: latest_per_key(rows, ["run", "id"], ["event_ts"]), resume)


def id_prefix_partition(chars: int = 3) -> Column:
    """Staging partition of a document: the first characters of its id.

    Any function of the key keeps all versions of a document in one partition.
    Ids that start with their creation time (as object ids do) put documents
    created close together, which is what a load holds, into the same
    few partitions, so it rewrites little; other ids stay correct, only less
    local.  Attributes inside the document (such as the order date) are not
    used, since they may change or be missing between versions.
    """
    return F.substring("object_id", 1, chars)


def document_load(spark: SparkSession, root: str, workflow: str = "ordersystem_orders_origin_to_stg",
                  partition: Column | None = None) -> CappedLoad:
    part = id_prefix_partition() if partition is None else partition
    return CappedLoad(spark, root, workflow, "update_ts", "ts", ENVELOPE, ("object_id",), ("update_ts",), part)


def catch_up_documents(spark: SparkSession, docs: DataFrame, root: str, limit: int = 10_000,
                       workflow: str = "ordersystem_orders_origin_to_stg",
                       partition: Column | None = None, resume: bool = False) -> list[RunReport]:
    """Load documents in capped runs after a timestamp cursor until a run reads nothing.

    A batch is extended through every row tied at its edge, so no tie is ever
    split; the cursor becomes the batch's largest ``update_ts``.  Each run
    upserts into the staging table and only then saves the cursor; in the end
    ``root``/staging holds the table, partitioned by ``partition`` (an id prefix by
    default; see :class:`CappedLoad`).  With ``resume``, go on from the cursor that
    an earlier call saved under ``root``.
    """
    load = document_load(spark, root, workflow, partition)
    return load.catch_up(docs, START_TS, limit, lambda rows: envelope(
        latest_per_key(rows, ["run", "_id"], ["update_ts"]), beside=("run",)), resume)


def catch_up_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run the capped outbox load (15,000 rows per run) until caught up; one row per run."""
    root = new_work_folder(spark, "catch-up-outbox")
    reports = catch_up_outbox(spark, read_feed(spark, folder, "bonus_events"), root)
    schema = "run_no int, rows_loaded bigint, cursor_after bigint"
    return spark.createDataFrame([(r.run_no, r.rows, r.cursor_after) for r in reports], schema)


def catch_up_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the capped order-document load (10,000 rows per run) until caught up; one row per run."""
    root = new_work_folder(spark, "catch-up-orders")
    reports = catch_up_documents(spark, read_feed(spark, folder, "order_docs"), root)
    schema = "run_no int, rows_read bigint, cursor_after timestamp_ntz"
    return spark.createDataFrame([(r.run_no, r.rows, r.cursor_after) for r in reports], schema)

