"""Data-quality checks over the feeds and the warehouse.

Row rules report every rule a row breaks; key checks find repeated keys and
references to nothing; the unresolved reports explain, row by row, why an
order or a delivery did not reach the detail layer, so that it can be fixed
at the source or retried on a later run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkyard.functions.time import OPEN_END, ntz, second_text
from forkyard.operators.quality import duplicate_keys, failed_rules, orphans
from forkyard.plans.queries import warehouse
from forkyard.plans.warehouse import FINISHED, Warehouse

MAX_ID = 100
FIRST_YEAR, LAST_YEAR = 2022, 2499


def _year_outside(col: Column) -> Column:
    return (F.year(col) < FIRST_YEAR) | (F.year(col) > LAST_YEAR)


def delivery_rules() -> dict[str, Column]:
    """Column rules of the delivery fact, applied to raw delivery rows."""
    return {
        "rate_missing": F.col("rate").isNull(),
        "tip_missing": F.col("tip_sum").isNull(),
        "tip_negative": F.col("tip_sum") < 0,
        "sum_negative": F.col("sum") < 0,
        "courier_missing": F.col("courier_id").isNull(),
        "delivery_ts_missing": F.col("delivery_ts").isNull(),
        "id_too_long": (F.length("delivery_id") > MAX_ID) | (F.length("courier_id") > MAX_ID),
        "year_range": _year_outside(F.col("order_ts")) | _year_outside(F.col("delivery_ts")),
    }


def order_document_rules() -> dict[str, Column]:
    """What the order dimension and the sales fact need from an order document."""
    items = F.col("order_items")
    return {
        "status_missing": F.col("final_status").isNull(),
        "user_missing": F.col("user").isNull() | F.col("user.id").isNull(),
        "restaurant_missing": F.col("restaurant").isNull() | F.col("restaurant.id").isNull(),
        "items_missing": items.isNull(),
        "items_empty": F.size(items) == 0,
        "item_price_negative": F.exists(items, lambda x: x["price"].isNull() | (x["price"] < 0)),
        "item_quantity": F.exists(items, lambda x: x["quantity"].isNull() | (x["quantity"] < 1)),
        "year_range": _year_outside(F.col("date")),
        "id_too_long": F.length("_id") > MAX_ID,
    }


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows that break a rule of the delivery fact, with the sorted rule names."""
    d = warehouse(spark, folder).feeds.delivery_api
    failed = d.withColumn("failed", failed_rules(delivery_rules())).where(F.size("failed") > 0)
    return failed.select("delivery_id", "order_ts", "fetched_at", "failed")


def check_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order document rows that break a rule the order and sales tables need."""
    o = warehouse(spark, folder).feeds.order_docs
    failed = o.withColumn("failed", failed_rules(order_document_rules())).where(F.size("failed") > 0)
    return failed.select("_id", "update_ts", "failed")


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery staging keys ``(delivery_id, order_ts)`` held by more than one row."""
    d = warehouse(spark, folder).feeds.delivery_api
    return duplicate_keys(d, ["delivery_id", "order_ts"], ignore=["fetched_at"]).select(
        "delivery_id", "order_ts", "n", "distinct_values"
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References between the feeds that point at nothing (a NULL reference included)."""
    w = warehouse(spark, folder)
    f = w.feeds
    lo = w.latest_orders

    def refs(name: str, child: DataFrame, child_id: Column, value: str, parent: DataFrame, key: str) -> DataFrame:
        c = child.select(child_id.cast("string").alias("child_id"), F.col(value).alias("value"))
        return orphans(c, "value", parent, key).select(F.lit(name).alias("fk"), "child_id", "value")

    parts = [
        refs("order_user", lo, F.col("_id"), "user_id", f.user_docs, "_id"),
        refs("order_restaurant", lo, F.col("_id"), "restaurant_id", f.restaurant_docs, "_id"),
        refs("delivery_order", f.delivery_api, F.col("delivery_id"), "order_id", f.order_docs, "_id"),
        refs("delivery_courier", f.delivery_api, F.col("delivery_id"), "courier_id", f.courier_api, "_id"),
        refs("bonus_user", f.bonus_users, F.col("id"), "order_user_id", f.user_docs, "_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty transactions whose JSON cannot be used, with the reason."""
    t = warehouse(spark, folder).bonus_transactions
    return t.where(F.col("reason").isNotNull()).select("event_id", "event_ts", "reason", "event_value")


def history_problems(dimension: str, hist: DataFrame, key: Column) -> DataFrame:
    """Versions of a Type 2 history that are empty, leave a gap, overlap, or stay open too early."""
    h = hist.select(key.alias("business_key"), "active_from", "active_to")
    w = Window.partitionBy("business_key").orderBy("active_from", "active_to")
    h = h.withColumn("_prev_to", F.lag("active_to").over(w)).withColumn("_next", F.lead("active_from").over(w))
    problem = (
        F.when(F.col("active_from") >= F.col("active_to"), F.lit("empty"))
        .when(F.col("active_from") > F.col("_prev_to"), F.lit("gap"))
        .when(F.col("active_from") < F.col("_prev_to"), F.lit("overlap"))
        .when((F.col("active_to") == ntz(OPEN_END)) & F.col("_next").isNotNull(), F.lit("open_not_last"))
    )
    return h.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        F.lit(dimension).alias("dimension"), "business_key", "active_from", "problem"
    )


def history_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the restaurant, courier and product histories (none when they are sound)."""
    w = warehouse(spark, folder)
    return (
        history_problems("dim_restaurants", w.dim_restaurants, F.col("restaurant_id"))
        .unionByName(history_problems("dim_couriers", w.dim_couriers, F.col("courier_id")))
        .unionByName(
            history_problems("dim_products", w.dim_products, F.concat_ws("/", "restaurant_id", "product_id"))
        )
    )


def reconcile(sales: DataFrame, report: DataFrame) -> DataFrame:
    """Daily totals of ``sales`` (facts with their orders' time and status) against those of a settlement mart."""
    facts = sales.where(F.col("order_status") == "CLOSED").groupBy(
        F.to_date("order_ts").alias("settlement_date")
    ).agg(F.sum("total_sum").alias("facts_total"), F.sum("bonus_payment").alias("facts_bonus"))
    mart = report.groupBy("settlement_date").agg(
        F.sum("orders_total_sum").alias("mart_total"), F.sum("orders_bonus_payment_sum").alias("mart_bonus")
    )
    j = facts.join(mart, "settlement_date", "full_outer")

    def amount(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)")

    return j.select(
        "settlement_date",
        amount("facts_total").alias("facts_total"),
        amount("mart_total").alias("mart_total"),
        amount("facts_bonus").alias("facts_bonus"),
        amount("mart_bonus").alias("mart_bonus"),
        (amount("facts_total") - amount("mart_total")).cast("decimal(18,2)").alias("difference"),
    )


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals of the settlement mart against the closed-order sales facts."""
    w = warehouse(spark, folder)
    return reconcile(w.sales_lines, w.settlement_report)


def orders_missing_bonus_event(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with items that no usable loyalty transaction matches, and why."""
    w = warehouse(spark, folder)
    lo = w.latest_orders.where(F.size("order_items") > 0).select(
        "_id", "restaurant_id", "order_ts", "final_status", second_text("order_ts").alias("date_text")
    )
    ev = w.usable_transactions.select(F.col("order_id").alias("e_order_id"), F.col("order_date").alias("e_date"))
    unmatched = lo.join(
        ev, (lo["_id"] == ev["e_order_id"]) & (lo["date_text"] == ev["e_date"]), "left_anti"
    )
    known = ev.select(F.col("e_order_id").alias("k_order_id"), F.lit(True).alias("has_event")).distinct()
    j = unmatched.join(known, unmatched["_id"] == known["k_order_id"], "left")
    reason = F.when(F.col("has_event"), F.lit("date_mismatch")).otherwise(F.lit("no_event"))
    return j.select(F.col("_id").alias("order_id"), "restaurant_id", "order_ts", "final_status",
                    reason.alias("reason"))


def unresolved_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders left out of the order dimension, with the first link that failed."""
    links = warehouse(spark, folder).order_links
    out = links.where(~(F.col("user_known") & F.col("restaurant_known") & F.col("ts_known")))
    reason = (
        F.when(~F.coalesce(F.col("final_status").isin(*FINISHED), F.lit(False)), F.lit("status"))
        .when(~F.col("user_known"), F.lit("unknown_user"))
        .when(~F.col("restaurant_known"), F.lit("no_restaurant_version"))
        .otherwise(F.lit("no_timestamp"))
    )
    return out.select(F.col("_id").alias("order_id"), "final_status", reason.alias("reason"))


def unresolved_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that do not reach the delivery fact, with the first cause."""
    w = warehouse(spark, folder)
    links = w.delivery_links
    orders = w.dim_orders.select(F.col("order_key"), F.lit(True).alias("order_loaded"))
    j = links.join(orders, links["order_id"] == orders["order_key"], "left")
    reason = (
        F.when(F.col("c_id").isNull(), F.lit("unknown_courier"))
        .when(F.col("order_loaded").isNull(), F.lit("order_not_loaded"))
        .when(F.col("rate").isNull() | F.col("tip_sum").isNull(), F.lit("missing_rate_or_tip"))
    )
    return j.select("delivery_id", "order_id", reason.alias("reason")).where(F.col("reason").isNotNull())
