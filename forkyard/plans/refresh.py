"""A stored warehouse that new source rows are carried into.

Every load reads only what its sources have added since the last one and follows the
keys that this changes: from an order to its items' price history, its sales and its
restaurant's day, from a delivery to its courier's month.  Rows that cannot be resolved
yet wait in tables of their own and are tried again in every load.  Facts are only ever
added, so a sale or a delivery stays as it was first loaded.

Rows may arrive in any order.  Histories are revised from the time of the earliest
observation that came or went, and an older version of a document never replaces a
newer one.  Loading the same rows again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkyard.functions.json import parse_bonus_transactions
from forkyard.functions.keys import surrogate_key
from forkyard.functions.time import HISTORY_START, calendar_parts, ntz, to_second
from forkyard.operators.asof import join_as_of
from forkyard.operators.latest import latest_per_key
from forkyard.operators.merge import beside_stored, row_changes, same_keys
from forkyard.operators.scd import history as whole_history
from forkyard.operators.scd import revise_history
from forkyard.plans.warehouse import FINISHED, Warehouse, sales_with_orders, settlement
from forkyard.sources.feeds import Feeds
from forkyard.sources.store import Counts, StoredTable, TableStore, no_rows

ITEMS = "array<struct<id string, name string, price decimal(14,2), quantity int>>"
PAYMENTS = "array<struct<product_id string, bonus_payment decimal(19,5), bonus_grant decimal(19,5)>>"

#: Ids of orders start with the time they were made at, so a load touches few partitions.
ORDERS_BY_ID = "substring(order_key, 1, 3)"
ORDERS_BY_MONTH = "date_format(order_ts, 'yyyy-MM')"

TABLES = {
    "dim_users": StoredTable("user_id string, user_name string, user_login string, update_ts timestamp_ntz", ("user_id",)),
    "orders": StoredTable(
        "order_key string, order_status string, user_id string, restaurant_id string, order_ts timestamp_ntz, "
        f"order_items {ITEMS}, update_ts timestamp_ntz", ("order_key",), ORDERS_BY_ID),
    "first_orders": StoredTable("restaurant_id string, first_order_ts timestamp_ntz", ("restaurant_id",)),
    "restaurant_names": StoredTable("restaurant_id string, restaurant_name string, seen_ts timestamp_ntz"),
    "dim_restaurants": StoredTable(
        "restaurant_id string, started timestamp_ntz, restaurant_name string, ended timestamp_ntz",
        ("restaurant_id", "started")),
    "courier_names": StoredTable("courier_id string, courier_name string, seen_ts timestamp_ntz"),
    "dim_couriers": StoredTable(
        "courier_id string, started timestamp_ntz, courier_name string, ended timestamp_ntz", ("courier_id", "started")),
    # Items of the latest order versions: ``sign`` is 1 when a version comes and -1 when a newer one replaces it.
    "item_prices": StoredTable(
        "restaurant_id string, product_id string, product_name string, product_price decimal(14,2), "
        "seen_ts timestamp_ntz, sign int", (), "date_format(seen_ts, 'yyyy-MM')"),
    "dim_products": StoredTable(
        "restaurant_id string, product_id string, started timestamp_ntz, product_name string, "
        "product_price decimal(14,2), ended timestamp_ntz", ("restaurant_id", "product_id", "started")),
    "dim_timestamps": StoredTable("ts timestamp_ntz", ("ts",), "date_format(ts, 'yyyy-MM')"),
    "dim_orders": StoredTable(
        "order_key string, order_status string, user_id string, restaurant_id string, restaurant_name string, "
        "order_ts timestamp_ntz", ("order_key",), ORDERS_BY_ID),
    "waiting_orders": StoredTable(
        "order_key string, order_status string, user_id string, restaurant_id string, order_ts timestamp_ntz"),
    "dim_deliveries": StoredTable(
        "delivery_key string, courier_id string, courier_name string, delivery_ts timestamp_ntz", ("delivery_key",),
        "substring(delivery_key, 1, 3)"),
    "waiting_deliveries": StoredTable(
        "delivery_key string, order_key string, courier_id string, courier_name string, delivery_ts timestamp_ntz, "
        "rate int, tip_sum decimal(14,2)", ("delivery_key",), "substring(delivery_key, 1, 3)"),
    "transactions": StoredTable(
        f"event_id long, order_key string, order_date string, product_payments {PAYMENTS}", ("event_id", "order_key"),
        ORDERS_BY_ID),
    "fct_product_sales": StoredTable(
        "order_key string, product_id string, restaurant_id string, product_name string, count int, "
        "price decimal(14,2), total_sum decimal(14,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2), "
        "order_ts timestamp_ntz", ("order_key", "product_id"), ORDERS_BY_MONTH),
    "fct_order_deliveries": StoredTable(
        "delivery_key string, order_key string, tip_sum decimal(14,2), rate decimal(4,2), courier_id string, "
        "courier_name string, delivery_ts timestamp_ntz, order_ts timestamp_ntz", ("delivery_key", "order_key"),
        ORDERS_BY_MONTH),
    "settlement_report": StoredTable(
        "restaurant_id string, restaurant_name string, settlement_date date, orders_count int, "
        "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), "
        "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), "
        "restaurant_reward_sum decimal(14,2)", ("restaurant_id", "settlement_date"),
        "date_format(settlement_date, 'yyyy-MM')"),
    "courier_ledger": StoredTable(
        "courier_id string, courier_name string, settlement_year int, settlement_month int, orders_count int, "
        "orders_total_sum decimal(14,2), rate_avg decimal(4,2), order_processing_fee decimal(14,2), "
        "courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)",
        ("courier_id", "settlement_year", "settlement_month"), "concat(settlement_year, '-', settlement_month)"),
}

#: The column that each source is read by, from the greatest value loaded on.
CURSORS = {"order_docs": "update_ts", "restaurant_docs": "update_ts", "user_docs": "update_ts",
           "courier_api": "fetched_at", "delivery_api": "fetched_at", "bonus_events": "id"}

MONTH = ["courier_id", "settlement_year", "settlement_month"]
DAY = ["restaurant_id", "settlement_date"]


class StoredWarehouse:
    """The warehouse stored under ``root``, empty at first."""

    def __init__(self, spark: SparkSession, root: str, history_start: dt.datetime = HISTORY_START,
                 marts: tuple[str, ...] = ("settlement_report", "courier_ledger")):
        """``marts`` names the reports to keep current."""
        self.spark = spark
        self.marts = marts
        self.store = TableStore(spark, root, TABLES)
        self.history_start = history_start

    # ---------------------------------------------------------------- loading

    def refresh(self, feeds: Feeds, names: tuple[str, ...] = tuple(CURSORS)) -> dict[str, Counts]:
        """Load what the feeds (or some of them) hold past the saved cursors; returns each table's counts.

        The cursors are saved together with the data they cover.
        """
        new, cursors = {}, dict(self.store.cursors)
        for name in names:
            rows, column, last = getattr(feeds, name), CURSORS[name], cursors.get(name)
            if last is not None:
                rows = rows.where(F.col(column) > (F.lit(last) if column == "id" else ntz(last)))
            top = rows.agg(F.max(column)).first()[0]
            if top is not None:
                new[name] = rows
                cursors[name] = top if column == "id" else top.isoformat()
        return self.load(cursors, **new)

    def load(self, cursors: dict | None = None, order_docs: DataFrame | None = None, restaurant_docs: DataFrame | None = None,
             user_docs: DataFrame | None = None, courier_api: DataFrame | None = None, delivery_api: DataFrame | None = None,
             bonus_events: DataFrame | None = None) -> dict[str, Counts]:
        """Carry new source rows through all tables and commit them, with new cursors if given."""
        self.store.begin()
        if user_docs is not None:
            self._load_users(user_docs)
        orders = self._load_orders(order_docs) if order_docs is not None else self._none("orders")
        if restaurant_docs is not None:
            self._load_restaurants(restaurant_docs)
        if courier_api is not None:
            names = courier_api.select(F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"),
                                       F.col("fetched_at").alias("seen_ts"))
            self._load_names("dim_couriers", "courier_names", names)
        self._load_timestamps(orders, delivery_api)
        links = self._link_orders(orders)
        deliveries = self._load_deliveries(delivery_api, links, courier_api is not None)
        sales = self._load_sales(orders, links, bonus_events)
        if "settlement_report" in self.marts:
            self._settle(sales, links)
        if "courier_ledger" in self.marts:
            self._pay_couriers(sales, deliveries)
        # What waits is not loaded yet, so it is not reported.
        counts = {name: count for name, count in self.store.counts.items() if not name.startswith("waiting_")}
        if cursors is not None:
            self.store.cursors = cursors
        self.store.commit()
        return counts

    def load_histories(self, order_docs: DataFrame, restaurant_docs: DataFrame) -> None:
        """Carry orders and restaurant documents into the price and name histories alone."""
        self.store.begin()
        self._load_orders(order_docs)
        self._load_restaurants(restaurant_docs)
        self.store.commit()

    def _none(self, name: str) -> DataFrame:
        """No changes of a table."""
        return no_rows(self.spark, f"{TABLES[name].columns}, change string")

    def _load_users(self, docs: DataFrame) -> None:
        """Type 1: the latest version with a name and a login."""
        complete = docs.where(F.col("name").isNotNull() & F.col("login").isNotNull())
        rows = complete.select(F.col("_id").alias("user_id"), F.col("name").alias("user_name"),
                               F.col("login").alias("user_login"), "update_ts")
        changes = beside_stored(self.store.read("dim_users"), rows, ["user_id"], ["update_ts"])
        newer = changes.where(F.col("old").isNull() | (F.col("update_ts") > F.col("old.update_ts")))
        same = F.struct("user_name", "user_login").eqNullSafe(F.struct("old.user_name", "old.user_login"))
        self.store.change("dim_users", newer.withColumn("change", F.when(same, "same").otherwise(F.col("change"))).drop("old"))

    def _load_orders(self, docs: DataFrame) -> DataFrame:
        """Keep each order's latest version; revise the histories of the products in what changed."""
        rows = docs.select(
            F.col("_id").alias("order_key"), F.col("final_status").alias("order_status"), F.col("user.id").alias("user_id"),
            F.col("restaurant.id").alias("restaurant_id"), to_second("date").alias("order_ts"), "order_items", "update_ts",
        )
        first = rows.where("restaurant_id is not null").groupBy("restaurant_id").agg(F.min("order_ts").alias("first_order_ts"))
        earlier = row_changes(self.store.read("first_orders"), first, ["restaurant_id"], partial=True)
        is_earlier = F.coalesce(F.col("first_order_ts") < F.col("old.first_order_ts"), F.col("old.first_order_ts").isNull())
        self.store.change("first_orders", earlier.where(is_earlier).drop("old"))

        stored = self.store.near("orders", rows).select("order_key", "restaurant_id", "order_items", "update_ts")
        changes = beside_stored(stored, rows, ["order_key"], ["update_ts"])
        changed = self.store.change("orders", changes.where(
            F.col("old").isNull() | (F.col("update_ts") > F.col("old.update_ts"))))

        def items(version: str, sign: int) -> DataFrame:
            found = changed.select(f"{version}restaurant_id", F.col(f"{version}update_ts").alias("seen_ts"),
                                   F.explode(f"{version}order_items").alias("item"))
            return found.where("item.id is not null").select(
                "restaurant_id", F.col("item.id").alias("product_id"), F.col("item.name").alias("product_name"),
                F.col("item.price").alias("product_price"), "seen_ts", F.lit(sign).alias("sign"))

        prices = self.store.append("item_prices", items("", 1).unionByName(items("old.", -1)))
        self._revise("dim_products", "item_prices", prices)
        return changed

    def _revise(self, history: str, observed: str, new: DataFrame) -> None:
        """Revise a stored history where new observations came or went."""
        keys = [key for key in TABLES[history].keys if key != "started"]
        stored = self.store.read(history)
        values = [name for name in stored.columns if name not in (*keys, "started", "ended")]
        held = self.store.folders.get(observed, {})
        if held and not self.store.folders.get(history) and all(folders == [self.store.load] for folders in held.values()):
            # Nothing was observed before this load, and so nothing withdrawn.
            first = whole_history(new.where("seen_ts is not null"), keys, "seen_ts", values)
            self.store.change(history, first.withColumnsRenamed({"active_from": "started", "active_to": "ended"}).drop(
                "version").withColumn("change", F.lit("inserted")))
            return
        touched = self.store.keep(f"{history}-touched", new.groupBy(*keys).agg(F.min("seen_ts").alias("since")))
        since = touched.agg(F.min("since")).first()[0]
        if since is None:
            return
        rows, sign = self.store.read(observed), None
        if "sign" in rows.columns:
            # From the month of the earliest change on; what newer versions replaced cancels out.
            rows, sign = self.store.read(observed, {part for part in held if part >= f"p{since:%Y-%m}"}), "sign"
        self.store.change(history, revise_history(stored, rows, touched, keys, "seen_ts", values, sign))

    def _load_names(self, history: str, observed: str, names: DataFrame) -> None:
        names = self.store.append(observed, names.distinct())
        self._revise(history, observed, names)

    def _load_restaurants(self, docs: DataFrame) -> None:
        self._load_names("dim_restaurants", "restaurant_names", docs.select(
            F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), F.col("update_ts").alias("seen_ts")))

    def _load_timestamps(self, orders: DataFrame, deliveries: DataFrame | None) -> None:
        """Times of finished orders and of deliveries that are not known yet."""
        times = orders.where(F.col("order_status").isin(*FINISHED)).select(F.col("order_ts").alias("ts"))
        if deliveries is not None:
            times = times.unionByName(deliveries.select(F.col("delivery_ts").alias("ts")))
        self._insert("dim_timestamps", times.where("ts is not null").distinct())

    def _insert(self, name: str, rows: DataFrame) -> DataFrame:
        """Add those rows whose key the table does not hold."""
        keys = TABLES[name].keys
        if self.store.folders.get(name):
            rows = self.store.keep(f"new-{name}", rows)  # read twice below
        held = self.store.near(name, rows).select(*keys)
        return self.store.change(name, rows.join(held, same_keys(rows, held, keys), "left_anti").withColumn("change", F.lit("inserted")))

    def _link_orders(self, orders: DataFrame) -> DataFrame:
        """Give known orders their new status, and add changed and waiting ones whose links now resolve."""
        waiting = self.store.read("waiting_orders")
        columns = waiting.columns
        changed = orders.select(*columns)
        candidates = waiting.join(changed.select("order_key"), "order_key", "left_anti").unionByName(changed)
        candidates = self.store.keep("candidates", candidates)
        held = self.store.near("dim_orders", changed)  # no order waits once it is held
        status = candidates.select("order_key", F.col("order_status").alias("new_status"))
        updated = held.join(status, "order_key").where(~F.col("new_status").eqNullSafe(F.col("order_status")))
        updated = updated.withColumn("order_status", F.col("new_status")).drop("new_status").withColumn("change", F.lit("updated"))

        users = self.dim_users().select(F.col("user_id").alias("u_id"))
        restaurants = self.dim_restaurants().select(
            F.col("restaurant_id").alias("r_id"), "restaurant_name", F.col("active_from").alias("r_from"), F.col("active_to").alias("r_to"))
        times = self.store.near("dim_timestamps", candidates.select(F.col("order_ts").alias("ts")))
        new = candidates.join(held, same_keys(candidates, held, ["order_key"]), "left_anti")
        linked = new.join(users, new["user_id"] == users["u_id"], "left")
        linked = join_as_of(linked, restaurants, [("restaurant_id", "r_id")], "order_ts", "left", "r_from", "r_to")
        linked = linked.join(times, linked["order_ts"] == times["ts"], "left")
        resolved = F.col("u_id").isNotNull() & F.col("r_id").isNotNull() & F.col("ts").isNotNull()
        linked = self.store.keep("order_links", linked.select(*columns, "restaurant_name", resolved.alias("resolved")))
        self.store.replace("waiting_orders", linked.where("not resolved"))
        inserted = linked.where("resolved").withColumn("change", F.lit("inserted"))
        return self.store.change("dim_orders", updated.unionByName(inserted.select(*updated.columns)))

    def _load_deliveries(self, rows: DataFrame | None, links: DataFrame, new_couriers: bool) -> DataFrame:
        """Add deliveries whose courier is known, and their facts once the order is.

        Of those that wait, only the ones that this load's couriers or orders may resolve are tried again.
        """
        waiting = self.store.read("waiting_deliveries")
        retried = waiting
        if not new_couriers:
            linked_now = links.where("change = 'inserted'").select("order_key")
            retried = waiting.where("courier_name is not null").join(linked_now, "order_key", "left_semi").select(*waiting.columns)
        candidates = retried.withColumns({"held": F.col("courier_name").isNotNull(), "waited": F.lit(True)})
        ordered = retried.select("order_key")
        if rows is not None:
            rows = rows.select(
                F.col("delivery_id").alias("delivery_key"), F.col("order_id").alias("order_key"), "courier_id",
                "delivery_ts", "rate", "tip_sum", "fetched_at")
            ordered = ordered.unionByName(rows.select("order_key"))
            known = self.store.near("dim_deliveries", rows).select("delivery_key").unionByName(waiting.select("delivery_key"))
            known = known.withColumn("known", F.lit(True))
            first = beside_stored(known, rows, ["delivery_key"], ["fetched_at"], F.min).where("change = 'inserted'")
            candidates = candidates.unionByName(first.withColumns(
                {"held": F.lit(False), "waited": F.lit(False), "courier_name": F.lit(None).cast("string")}).drop("fetched_at", "change", "old"))
        couriers = self.dim_couriers().select(
            F.col("courier_id").alias("c_id"), F.col("courier_name").alias("c_name"), F.col("active_from").alias("c_from"),
            F.col("active_to").alias("c_to"))
        linked = join_as_of(candidates, couriers, [("courier_id", "c_id")], "delivery_ts", "left", "c_from", "c_to")
        orders = self.store.near("dim_orders", ordered).select("order_key", "order_ts")
        linked = linked.join(orders, "order_key", "left").withColumn("loaded", F.col("held") | F.col("c_id").isNotNull())
        linked = self.store.keep("delivery_links", linked.withColumn("courier_name", F.coalesce("courier_name", "c_name")).select(
            *waiting.columns, "order_ts", "held", "waited", "loaded"))
        self.store.change("dim_deliveries", linked.where("loaded and not held").withColumn("change", F.lit("inserted")))
        waits = F.expr("not loaded or order_ts is null")
        change = F.when(waits & ~F.col("waited"), "inserted").when(~waits & F.col("waited"), "removed").when(
            F.expr("waited and loaded and not held"), "updated")
        self.store.change("waiting_deliveries", linked.select(*waiting.columns, change.alias("change")).where("change is not null"))
        # A delivery without a rating or a tip is never loaded into the fact.
        facts = linked.where("loaded and order_ts is not null and rate is not null and tip_sum is not null")
        return self.store.change("fct_order_deliveries", facts.withColumn("change", F.lit("inserted")))

    def _load_sales(self, orders: DataFrame, links: DataFrame, events: DataFrame | None) -> DataFrame:
        """Add the sales of changed orders, of orders that just resolved and of those that new events name."""
        touched = orders.select("order_key").unionByName(links.select("order_key"))
        if events is not None:
            rows = events.where("event_type = 'bonus_transaction'").select(F.col("id").alias("event_id"), "event_ts", "event_value")
            usable = parse_bonus_transactions(latest_per_key(rows, ["event_id"], ["event_ts"])).where("reason is null")
            paid = usable.select("event_id", F.col("order_id").alias("order_key"), "order_date", "product_payments")
            paid = self._insert("transactions", paid.where("order_key is not null"))
            touched = touched.unionByName(paid.select("order_key"))
        touched = self.store.keep("touched_orders", touched.distinct())
        partitions = self.store.partitions_of("orders", touched)
        latest, known, payments = (
            self.store.read(name, partitions).join(touched, "order_key", "left_semi") for name in ("orders", "dim_orders", "transactions"))
        # The same rules as for a whole build, over the touched orders.
        w = Warehouse(Feeds(), materialize=())
        w.__dict__["latest_orders"] = latest.withColumnRenamed("order_key", "_id")
        w.__dict__["usable_transactions"] = payments.withColumnRenamed("order_key", "order_id")
        w.__dict__["dim_orders"] = known
        w.__dict__["dim_products"] = self.dim_products()
        # A fact is stored by the time that its order was first linked with.
        lines = w.linked_lines.withColumn("order_ts", F.col("linked_ts"))
        return self._insert("fct_product_sales", lines.select(*TABLES["fct_product_sales"].typed()))

    def _settle(self, sales: DataFrame, links: DataFrame) -> None:
        """Settle again the restaurant-days with new sales or with orders of another status."""
        day = F.to_date("order_ts").alias("settlement_date")
        restated = links.where("change = 'updated'")
        sold = self.store.near("fct_product_sales", restated).join(restated.select("order_key"), "order_key", "left_semi")
        days = self.store.keep("days", sales.select("restaurant_id", day).unionByName(sold.select("restaurant_id", day)).distinct())
        facts = self.store.near("fct_product_sales", days.select(F.col("settlement_date").alias("order_ts")))
        facts = facts.select("order_key", "restaurant_id", "total_sum", "bonus_payment", "bonus_grant", day)
        facts = self.store.keep("settled_sales", facts.join(days, same_keys(facts, days, DAY), "left_semi").drop("settlement_date"))
        lines = sales_with_orders(facts, self.store.near("dim_orders", facts))
        before = self.store.near("settlement_report", days)
        before = before.join(days, same_keys(before, days, DAY), "left_semi")
        self.store.change("settlement_report", row_changes(before, settlement(lines), DAY).drop("old"))

    def _pay_couriers(self, sales: DataFrame, deliveries: DataFrame) -> None:
        """Work out again the courier-months with new deliveries or with new sales of delivered orders."""
        year, month = F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")
        delivered = self.store.near("fct_order_deliveries", sales).join(sales.select("order_key"), "order_key", "left_semi")
        months = deliveries.select("courier_id", year, month).unionByName(delivered.select("courier_id", year, month))
        months = self.store.keep("months", months.distinct())
        dates = months.select(F.make_date("settlement_year", "settlement_month", F.lit(1)).alias("order_ts"))
        partitions = self.store.partitions_of("fct_order_deliveries", dates)
        rows = self.store.read("fct_order_deliveries", partitions).select("*", year, month).drop("order_ts")
        rows = rows.join(months, same_keys(rows, months, MONTH), "left_semi")
        totals = self.store.read("fct_product_sales", partitions).groupBy("order_key").agg(F.sum("total_sum").cast("decimal(14,2)").alias("total"))
        w = Warehouse(Feeds(), materialize=())
        w.__dict__["ledger_rows"] = self.store.keep("ledger_rows", rows.join(totals, "order_key"))
        before = self.store.near("courier_ledger", months)
        before = before.join(months, same_keys(before, months, MONTH), "left_semi")
        self.store.change("courier_ledger", row_changes(before, w.courier_ledger, MONTH).drop("old"))

    # ---------------------------------------------------------------- reading

    def _versions(self, name: str, first_from) -> DataFrame:
        """A history with half-open validity; ``first_from`` says when the first version of a key starts."""
        keys = [key for key in TABLES[name].keys if key != "started"]
        rows = self.store.read(name)
        if name == "dim_restaurants":
            rows = rows.join(self.store.read("first_orders"), "restaurant_id", "left")
        first = F.min("started").over(Window.partitionBy(*keys)) == F.col("started")
        return rows.withColumn("active_from", F.when(first, first_from).otherwise(F.col("started"))).withColumnRenamed("ended", "active_to")

    def dim_users(self) -> DataFrame:
        return self.store.read("dim_users").select(surrogate_key("user_id").alias("user_key"), "user_id", "user_name", "user_login")

    def dim_restaurants(self) -> DataFrame:
        return self._versions("dim_restaurants", F.least("started", "first_order_ts")).select(
            surrogate_key("restaurant_id", "started").alias("restaurant_key"), "restaurant_id", "restaurant_name", "active_from", "active_to")

    def dim_couriers(self) -> DataFrame:
        return self._versions("dim_couriers", ntz(self.history_start)).select(
            surrogate_key("courier_id", "started").alias("courier_key"), "courier_id", "courier_name", "active_from", "active_to")

    def dim_products(self) -> DataFrame:
        return self._versions("dim_products", ntz(self.history_start)).select(
            surrogate_key("restaurant_id", "product_id", "started").alias("product_key"), "restaurant_id", "product_id",
            "product_name", "product_price", "active_from", "active_to")

    def dim_timestamps(self) -> DataFrame:
        parts = calendar_parts("ts")
        return self.store.read("dim_timestamps").select(
            surrogate_key(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("timestamp_key"), "ts",
            *[part.alias(name) for name, part in parts.items()])

    def versions(self) -> DataFrame:
        """Both histories that orders take part in, as one table of restaurant and product versions."""
        restaurants = self.dim_restaurants().select(
            F.lit("dim_restaurants").alias("dimension"), "restaurant_id", F.lit(None).cast("string").alias("product_id"),
            "active_from", F.col("restaurant_name").alias("name"), F.lit(None).cast("decimal(14,2)").alias("price"), "active_to")
        return restaurants.unionByName(self.dim_products().select(
            F.lit("dim_products").alias("dimension"), "restaurant_id", "product_id", "active_from",
            F.col("product_name").alias("name"), F.col("product_price").alias("price"), "active_to"))

    def table(self, name: str) -> DataFrame:
        """A dimension, fact or mart by name."""
        if hasattr(self, name):
            return getattr(self, name)()
        extra = {"fct_product_sales": ["order_ts"], "fct_order_deliveries": ["courier_id", "courier_name", "delivery_ts", "order_ts"]}
        return self.store.read(name).drop(*extra.get(name, []))
