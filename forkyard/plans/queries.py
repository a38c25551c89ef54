"""Warehouse tables as queries over a folder of raw feeds.

Every function takes ``(spark, folder)`` and returns a DataFrame without
running it.  They are the read side of the warehouse: the same definitions
the build and refresh jobs write to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkyard.plans.warehouse import Warehouse
from forkyard.sources.feeds import Feeds


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(Feeds.from_folder(spark, folder))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 user dimension: the latest version with a name and a login."""
    return warehouse(spark, folder).dim_users


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 restaurant dimension on name, first version back-dated to the earliest order."""
    return warehouse(spark, folder).dim_restaurants


def dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 courier dimension on name; a change counts from the fetch that shows it."""
    return warehouse(spark, folder).dim_couriers


def dim_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct times of finished orders and of deliveries, split into calendar parts."""
    return warehouse(spark, folder).dim_timestamps


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 product dimension per restaurant on name and price, mined from order items."""
    return warehouse(spark, folder).dim_products


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Finished orders with their user, restaurant version and timestamp resolved."""
    return warehouse(spark, folder).dim_orders


def dim_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """First-fetched deliveries linked to the courier version at delivery time."""
    return warehouse(spark, folder).dim_deliveries


def restaurant_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest order time and number of orders per restaurant."""
    return warehouse(spark, folder).restaurant_first_order


def fct_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order items matched to loyalty payments, with quantity, price, total and bonuses."""
    return warehouse(spark, folder).fct_product_sales


def fct_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries linked to loaded orders with tip and rating."""
    return warehouse(spark, folder).fct_order_deliveries


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily amount owed to each restaurant from closed orders."""
    return warehouse(spark, folder).settlement_report


def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly amount owed to each courier, by rating tier with per-order floors."""
    return warehouse(spark, folder).courier_ledger


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's sales total with the year and month of its order time."""
    return warehouse(spark, folder).order_totals


def courier_monthly_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per courier and order month, and the payout tier it selects."""
    return warehouse(spark, folder).courier_monthly_rating.select(
        "courier_id", "settlement_year", "settlement_month", "deliveries", "rate_sum", "rate_avg", "tier_percent"
    )


def courier_order_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered order, the courier's payout and reward before monthly rounding."""
    return warehouse(spark, folder).courier_order_payout.select(
        "delivery_key", "order_key", "courier_id", "settlement_year", "settlement_month", "orders_total_sum",
        "tier_percent", "payout", "reward",
    )


def explode_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of each order's latest version, with its position."""
    return warehouse(spark, folder).order_items.select(
        "order_id", F.col("item_pos").cast("int").alias("item_pos"), "restaurant_id", "product_id",
        "product_name", "price", "quantity",
    )


def match_bonus_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Order items matched to loyalty payment entries on order, product and date text."""
    return warehouse(spark, folder).matched_payments.select(
        "order_id", "product_id", "event_id", F.col("item_pos").cast("int").alias("item_pos"), "quantity", "price",
        "bonus_payment", "bonus_grant",
    )


def parse_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty transactions parsed into typed order-level fields, malformed ones flagged."""
    from forkyard.functions.money import to_money

    t = warehouse(spark, folder).bonus_transactions
    return t.select(
        "event_id", "event_ts", F.col("reason").isNull().alias("valid"), "user_id", "order_id", "order_date",
        F.col("payments").cast("int").alias("payments"),
        to_money(F.col("payment_sum")).alias("payment_sum"),
        to_money(F.col("granted_sum")).alias("granted_sum"),
    )


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the restaurant version valid at its order time, if any."""
    from forkyard.operators.asof import join_as_of

    w = warehouse(spark, folder)
    lo = w.latest_orders.select(F.col("_id").alias("order_id"), "restaurant_id", "order_ts")
    rest = w.dim_restaurants.select(
        F.col("restaurant_id").alias("r_id"), "restaurant_name", "active_from", "active_to"
    )
    j = join_as_of(lo, rest, [("restaurant_id", "r_id")], "order_ts", how="left")
    return j.select("order_id", "restaurant_id", "order_ts", "restaurant_name", "active_from")


def latest_order_version(spark: SparkSession, folder: str) -> DataFrame:
    """The current document of each order, with the number of distinct versions seen."""
    w = warehouse(spark, folder)
    counts = w.feeds.order_docs.groupBy(F.col("_id").alias("c_id")).agg(
        F.count_distinct("update_ts").cast("int").alias("versions")
    )
    lo = w.latest_orders
    j = lo.join(counts, lo["_id"] == counts["c_id"], "inner")
    return j.select(
        F.col("_id").alias("order_id"), F.col("date").alias("order_ts"), "final_status", "restaurant_id",
        "user_id", "cost", "update_ts", "versions",
    )


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stable key of every restaurant version, numbered per restaurant in time order."""
    return warehouse(spark, folder).restaurant_versions.select(
        "restaurant_id", F.col("version").cast("int").alias("version"), "restaurant_key"
    )


def dimension_as_of(spark: SparkSession, folder: str, as_of: str = "2024-06-30 12:00:00") -> DataFrame:
    """Restaurant and courier versions valid at one instant (mid-2024 by default)."""
    from forkyard.functions.time import ntz

    w = warehouse(spark, folder)
    t = ntz(as_of)
    r = w.dim_restaurants.where((F.col("active_from") <= t) & (t < F.col("active_to"))).select(
        F.lit("restaurant").alias("entity"), F.col("restaurant_id").alias("entity_id"),
        F.col("restaurant_name").alias("name"), "active_from",
    )
    c = w.dim_couriers.where((F.col("active_from") <= t) & (t < F.col("active_to"))).select(
        F.lit("courier").alias("entity"), F.col("courier_id").alias("entity_id"),
        F.col("courier_name").alias("name"), "active_from",
    )
    return r.unionByName(c)


def courier_payout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and order month: the tier, how many orders were paid the floor, and how
    much the floors added on top of the tier percentage (unrounded amounts, exact)."""
    from forkyard.plans.warehouse import tier_floor

    p = warehouse(spark, folder).courier_order_payout
    share = p["orders_total_sum"] * (F.col("tier_percent").cast("decimal(3,0)") / F.lit(100).cast("decimal(3,0)"))
    floored = share < tier_floor(F.col("tier_percent"))
    agg = p.groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.max("tier_percent").alias("tier_percent"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(floored).alias("floored_orders"),
        F.sum(F.col("payout") - F.least(share, F.col("payout"))).alias("floor_top_up"),
        F.sum("payout").alias("payout"),
    )
    return agg.select(
        "courier_id", "settlement_year", "settlement_month", "tier_percent", "orders", "floored_orders",
        F.col("floor_top_up").cast("decimal(19,5)").alias("floor_top_up"),
        F.col("payout").cast("decimal(19,5)").alias("payout"),
    )


def restaurant_bonus_share(spark: SparkSession, folder: str, limit_share: str = "0.75") -> DataFrame:
    """Per restaurant and settlement day: loyalty payments as a share of sales, flagged when
    above the share a settlement may carry (75 % by default)."""
    from forkyard.functions.money import dec

    m = warehouse(spark, folder).settlement_report
    share = F.when(
        F.col("orders_total_sum") > 0,
        F.round(F.col("orders_bonus_payment_sum") / F.col("orders_total_sum"), 4),
    )
    return m.select(
        "restaurant_id", "settlement_date", "orders_total_sum", "orders_bonus_payment_sum",
        share.cast("decimal(9,4)").alias("bonus_share"),
        (F.col("orders_bonus_payment_sum") > dec(limit_share, 4, 2) * F.col("orders_total_sum")).alias(
            "over_limit"),
    )
