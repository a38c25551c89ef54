"""Forgetting people who have not been seen for a long time.

Names and logins of users and the addresses of their deliveries are erased from the staged
rows and from the user dimension.  Ids stay, and so do all facts and marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkyard.functions.time import ntz
from forkyard.operators.merge import beside_stored, row_changes
from forkyard.plans.refresh import TABLES, StoredWarehouse
from forkyard.plans.staging import delivery_objects, envelope
from forkyard.sources.feeds import Feeds
from forkyard.sources.store import StoredTable, TableStore
from forkyard.sources.tables import new_work_folder

#: Users who were last seen before this are forgotten.
KEEP_FROM = dt.datetime(2024, 7, 1)

STAGED = {
    "stg_users": StoredTable("object_id string, object_value string, update_ts timestamp_ntz", ("object_id",)),
    "stg_deliveries": StoredTable(
        "object_id string, update_ts timestamp_ntz, object_value string, fetched_at timestamp_ntz",
        ("object_id", "update_ts"), "date_format(update_ts, 'yyyy-MM')"),
    "forgotten_users": StoredTable("user_id string, last_seen_ts timestamp_ntz", ("user_id",)),
    "forgotten_deliveries": StoredTable("delivery_id string", ("delivery_id",)),
}

# Fields of staged objects, in the order in which they are written.
USER_OBJECT = "_id string, login string, name string, update_ts string"
DELIVERY_OBJECT = ("order_id string, order_ts string, delivery_id string, courier_id string, address string, "
                   "delivery_ts string, rate int, sum decimal(14,2), tip_sum decimal(14,2)")

#: Tables with personal data; for staged objects, their fields and those to erase.
PERSONAL = {"dim_users": (), "stg_users": (USER_OBJECT, "name", "login"), "stg_deliveries": (DELIVERY_OBJECT, "address")}


def without_fields(schema: str, *names: str) -> Column:
    """``object_value`` with some fields set to null and all others as they are."""
    value = F.from_json("object_value", schema, {"mode": "FAILFAST"})
    for name in names:
        value = value.withField(name, F.lit(None).cast("string"))
    return F.to_json(value, {"ignoreNullFields": "false"})


class ForgettingWarehouse(StoredWarehouse):
    """A stored warehouse that also keeps users and deliveries as staged, and can forget people.

    It remembers the ids of those it forgot and until when they had been seen, so that loading
    old rows again does not bring their data back.  A user who comes back later is stored again.
    """

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        self.store = TableStore(spark, root, {**TABLES, **STAGED})

    def _load_users(self, docs: DataFrame) -> None:
        forgotten = self.store.read("forgotten_users").withColumnRenamed("user_id", "_id")
        known = F.col("last_seen_ts").isNull() | (F.col("update_ts") > F.col("last_seen_ts"))
        docs = docs.join(forgotten, "_id", "left").withColumns(
            {name: F.when(known, F.col(name)) for name in ("name", "login")}).select(*docs.columns)
        self._stage("stg_users", envelope(docs), "update_ts")
        super()._load_users(docs)

    def _load_deliveries(self, rows: DataFrame | None, links: DataFrame, new_couriers: bool) -> DataFrame:
        if rows is not None:
            forgotten = self.store.read("forgotten_deliveries").withColumn("forgotten", F.lit(True))
            rows = rows.join(forgotten, "delivery_id", "left").withColumn(
                "address", F.when(F.col("forgotten").isNull(), F.col("address"))).select(*rows.columns)
            self._stage("stg_deliveries", delivery_objects(rows), "fetched_at")
        return super()._load_deliveries(rows, links, new_couriers)

    def _stage(self, name: str, rows: DataFrame, version: str) -> None:
        """Keep the latest version of each staged object."""
        keys = STAGED[name].keys
        changes = beside_stored(self.store.near(name, rows).select(*keys, version), rows, keys, [version])
        self.store.change(name, changes.where(F.col("old").isNull() | (F.col(version) > F.col(f"old.{version}"))).drop("old"))

    def forget(self, feeds: Feeds, keep_from: dt.datetime) -> DataFrame:
        """Erase the personal data of all users last seen before ``keep_from``.

        A user is seen when a document of theirs is updated and when they order.  Returns the
        users with the numbers of their documents, orders and deliveries.
        """
        self.store.begin()
        placed = feeds.order_docs.where("user.id is not null").groupBy(
            F.col("user.id").alias("user_id"), F.col("_id").alias("order_id")).agg(F.max("date").alias("date"))
        ordered = placed.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.max("date").alias("last_order"))
        users = feeds.user_docs.groupBy(F.col("_id").alias("user_id")).agg(
            F.count_distinct("update_ts").alias("documents"), F.max("update_ts").alias("last_update"))
        seen = users.join(ordered, "user_id", "left").withColumn("last_seen_ts", F.greatest("last_update", "last_order"))
        people = self.store.keep("unseen_users", seen.where(F.col("last_seen_ts") < ntz(keep_from)))
        theirs = placed.join(people.select("user_id"), "user_id").select("user_id", "order_id")
        deliveries = feeds.delivery_api.select("delivery_id", "order_id").distinct()
        theirs = self.store.keep("unseen_deliveries", theirs.join(deliveries, "order_id").select("user_id", "delivery_id").distinct())

        self._erase(people.select("user_id", "last_seen_ts"), theirs.select("delivery_id").distinct())
        self.store.commit()
        self.check_forgotten()
        counts = theirs.groupBy("user_id").agg(F.count(F.lit(1)).alias("deliveries"))
        return people.join(counts, "user_id", "left").select(
            "user_id", "last_seen_ts", "documents", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "deliveries")])

    def _erase(self, people: DataFrame, deliveries: DataFrame) -> None:
        self.store.change("forgotten_users", row_changes(
            self.store.read("forgotten_users"), people, ["user_id"], partial=True).drop("old"))
        known = self.store.read("forgotten_deliveries")
        self.store.change("forgotten_deliveries", deliveries.join(known, "delivery_id", "left_anti").withColumn("change", F.lit("inserted")))
        for name in PERSONAL:
            partitions = self.store.partitions_of(name, self._revealing(name))
            if partitions:
                rows = self._with_forgotten(name, "left", partitions)
                self.store.rewrite(name, rows.withColumns(
                    {column: F.when(F.col("gone"), value).otherwise(F.col(column)) for column, value in self._erased(name).items()}), partitions)

    def _erased(self, name: str) -> dict[str, Column]:
        """The columns of a table that show personal data, with it erased."""
        if name == "dim_users":
            return {column: F.lit(None).cast("string") for column in ("user_name", "user_login")}
        return {"object_value": without_fields(*PERSONAL[name])}

    def _with_forgotten(self, name: str, how: str, partitions: set[str] | None = None) -> DataFrame:
        """Stored rows and whether they are ``gone``: of someone forgotten, and not from after they came back."""
        rows = self.store.read(name, partitions)
        key = self.store.tables[name].keys[0]
        if name == "stg_deliveries":
            forgotten = self.store.read("forgotten_deliveries").select(F.col("delivery_id").alias(key), F.lit(True).alias("gone"))
            return rows.join(forgotten, key, how)
        forgotten = self.store.read("forgotten_users").select(F.col("user_id").alias(key), "last_seen_ts")
        return rows.join(forgotten, key, how).withColumn("gone", F.expr("update_ts <= last_seen_ts"))

    def _revealing(self, name: str) -> DataFrame:
        """Stored rows that show what is to be forgotten."""
        erased = self._erased(name)
        clean = F.struct(*erased).eqNullSafe(F.struct(*[value.alias(column) for column, value in erased.items()]))
        return self._with_forgotten(name, "inner").where(F.col("gone") & ~clean)

    def check_forgotten(self) -> None:
        """Fail if a stored table shows data of forgotten users."""
        for name in PERSONAL:
            if not self._revealing(name).isEmpty():
                raise RuntimeError(f"{name} holds personal data of forgotten users")


def expire_personal_data(spark: SparkSession, folder: str, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """Store the warehouse, forget the users not seen since ``keep_from`` and report them.

    The same users and deliveries are then loaded again, to check that no erased value returns.
    """
    feeds = Feeds.from_folder(spark, folder)
    warehouse = ForgettingWarehouse(spark, new_work_folder(spark, "expiry"))
    warehouse.refresh(feeds)
    report = warehouse.forget(feeds, keep_from)
    warehouse.load(user_docs=feeds.user_docs, delivery_api=feeds.delivery_api)
    warehouse.check_forgotten()
    return report
