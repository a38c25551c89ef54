"""Staging couriers and deliveries from the paged delivery API, asked now or saved before.

A run that asks the API first lands every page as it came in a folder of its own, so each
page is requested once and a page that fails stops the run before any table is touched.
The landed objects are then upserted into staging, and last the cursor moves.

Saved responses are judged load by load: a load counts only if every page up to its first
empty one was read whole.  Objects are staged with all their keys and exact numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.functions.json import MICRO_TEXT
from forkyard.functions.time import ntz
from forkyard.operators.incremental import CURSOR_SCHEMA, advance
from forkyard.operators.latest import latest_per_key
from forkyard.plans.staging import (
    DELIVERY_STATE, START_TS, courier_objects, delivery_objects, id_prefix_partition, saved_cursor,
)
from forkyard.schemas import COURIER_API, DELIVERY_API
from forkyard.sources.paged_api import read_paged_api
from forkyard.sources.tables import VersionedTable, new_work_folder, read_partitioned, upsert_partitions

# Saved responses, one row per page read.
SAVED_PAGES = "response_id string, load_id string, page int, received_at timestamp_ntz, status int, body string"

COURIER_STATE = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_value", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def landed_objects(spark: SparkSession, schema: T.StructType, fetched_at: dt.datetime, **options: str) -> DataFrame:
    """Every object of the API, typed by ``schema``; one that does not fit the schema fails the run."""
    folder = new_work_folder(spark, "api-pages")
    read_paged_api(spark, **options).write.parquet(folder)
    fields = T.StructType([field for field in schema.fields if field.name != "fetched_at"])
    typed = F.from_json("object_value", fields, {"mode": "FAILFAST"})
    return spark.read.parquet(folder).select(typed.alias("o")).select("o.*", ntz(fetched_at).alias("fetched_at"))


def whole_loads(pages: DataFrame, required: list[str]) -> DataFrame:
    """The objects of all loads that were read to their end: ``object_value``, ``received_at``, ``position``
    and the ``required`` keys as text.

    A load goes from page 0 to its first page that is an empty array.  It fails, with all its
    objects, if a page up to there is missing, has another status than 200 or is not an array
    of objects that have every required key.  Repeated pages all count.
    """
    def key(item: Column, name: str) -> Column:
        return F.try_variant_get(item, f"$.{name}", "string")

    def is_object(item: Column) -> Column:
        good = F.schema_of_variant(item).startswith("OBJECT")
        for name in required:
            good &= key(item, name).isNotNull()
        return F.coalesce(good, F.lit(False))

    # Null unless the body is one complete array.
    items = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    read = pages.where("page >= 0").select("load_id", "page", "status", items.alias("items")).select(
        "load_id", "page", F.coalesce(F.size("items") == 0, F.lit(False)).alias("last"),
        F.coalesce((F.col("status") == 200) & F.forall("items", is_object), F.lit(False)).alias("good"))
    ends = read.where("last").groupBy("load_id").agg(F.min("page").alias("end"))
    whole = read.join(ends, "load_id").where("page <= end").groupBy("load_id", "end").agg(
        F.count_distinct("page").alias("pages"), F.every("good").alias("good")).where("good and pages = end + 1")
    counted = pages.join(whole.select("load_id", "end"), "load_id").where("page between 0 and end")
    objects = counted.select("received_at", F.posexplode(items).alias("position", "item"))
    return objects.select(
        F.to_json("item").alias("object_value"), "received_at", "position", *[key(F.col("item"), name).alias(name) for name in required])


def stage_courier_pages(spark: SparkSession, root: str, pages: DataFrame) -> DataFrame:
    """Upsert the couriers of all whole loads into staging under ``root``; returns the staged rows.

    The latest response wins, then the later place in it.  Couriers that later loads lack stay.
    """
    couriers = whole_loads(pages, ["_id"]).withColumnRenamed("_id", "object_id")
    latest = latest_per_key(couriers, ["object_id"], ["received_at", "position"]).withColumnRenamed("received_at", "fetched_at")
    upsert_partitions(spark, f"{root}/couriers", latest, ["object_id"], ["fetched_at"], id_prefix_partition(1), COURIER_STATE,
                      keep_newer=True)
    return read_partitioned(spark, f"{root}/couriers", COURIER_STATE).select("object_id", "object_value")


def stage_delivery_pages(spark: SparkSession, root: str, pages: DataFrame) -> DataFrame:
    """Upsert the deliveries of all whole loads into staging under ``root``; returns the staged rows.

    The cursor, the greatest order time staged, is saved after the data; loads that failed or
    found nothing leave both as they were.
    """
    keys = ["object_id", "update_ts"]
    deliveries = whole_loads(pages, ["delivery_id", "order_ts"]).select(
        F.col("delivery_id").alias("object_id"), F.col("order_ts").cast("timestamp_ntz").alias("update_ts"), "object_value",
        "received_at", "position")
    latest = latest_per_key(deliveries, keys, ["received_at", "position"]).withColumnRenamed("received_at", "fetched_at")
    upsert_partitions(spark, f"{root}/deliveries", latest, keys, ["fetched_at"], F.date_format("update_ts", "yyyy-MM"),
                      DELIVERY_STATE, keep_newer=True)
    staged = read_partitioned(spark, f"{root}/deliveries", DELIVERY_STATE)
    cursors = VersionedTable(spark, f"{root}/deliveries-cursor", CURSOR_SCHEMA)
    version = (cursors.latest_version() or 0) + 1
    cursors.commit(advance(cursors.read(), "deliveries_origin_to_stg", staged, "update_ts"), version)
    return staged.drop("fetched_at")


def _saved_pages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SAVED_PAGES).parquet(f"{folder}/{name}.parquet")


def stg_couriers_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers staged from the saved responses of the delivery API."""
    return stage_courier_pages(spark, new_work_folder(spark, "courier-pages"), _saved_pages(spark, folder, "courier_pages"))


def stg_deliveries_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries staged from the saved responses of the delivery API."""
    return stage_delivery_pages(spark, new_work_folder(spark, "delivery-pages"), _saved_pages(spark, folder, "delivery_pages"))


def load_couriers(spark: SparkSession, root: str, fetched_at: dt.datetime, **options: str) -> DataFrame:
    """Fetch all couriers and upsert them into staging under ``root``; returns the staged rows.

    ``options`` are those of the paged API source.  A later fetch replaces an earlier one.
    """
    couriers = landed_objects(spark, COURIER_API, fetched_at, **{"sort_field": "_id", **options})
    upsert_partitions(spark, f"{root}/couriers", courier_objects(couriers), ["object_id"], ["fetched_at"],
                      id_prefix_partition(), COURIER_STATE, keep_newer=True)
    return read_partitioned(spark, f"{root}/couriers", COURIER_STATE).select("object_id", "object_value")


def load_deliveries(spark: SparkSession, root: str, fetched_at: dt.datetime, **options: str) -> DataFrame:
    """Fetch the deliveries from the saved order time on and upsert them into staging under ``root``.

    The bound is inclusive, so deliveries of the last order time are read again and replace
    themselves.  The cursor is saved after the data.  Returns the staged rows.
    """
    cursors = VersionedTable(spark, f"{root}/deliveries-cursor", CURSOR_SCHEMA)
    workflow = "deliveries_origin_to_stg"
    since = saved_cursor(cursors, workflow, "last_loaded_ts", START_TS)
    asked = {"sort_field": "order_ts", "from": since.strftime("%Y-%m-%d %H:%M:%S.%f"), **options}
    deliveries = landed_objects(spark, DELIVERY_API, fetched_at, **asked).where(F.col("order_ts") >= ntz(since))
    upsert_partitions(spark, f"{root}/deliveries", delivery_objects(deliveries), ["object_id", "update_ts"],
                      ["fetched_at"], F.date_format("update_ts", "yyyy-MM"), DELIVERY_STATE, keep_newer=True)
    version = (cursors.latest_version() or 0) + 1
    cursors.commit(advance(cursors.read(), workflow, deliveries, "order_ts"), version)
    return read_partitioned(spark, f"{root}/deliveries", DELIVERY_STATE).drop("fetched_at")
