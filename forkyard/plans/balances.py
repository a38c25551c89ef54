"""What is still open between the business and its restaurants, couriers and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkyard.operators.latest import latest_per_key
from forkyard.operators.merge import same_keys
from forkyard.plans.warehouse import Warehouse
from forkyard.sources.feeds import Feeds
from forkyard.sources.tables import new_work_folder

MONEY_SUM = "decimal(18,2)"


def unsettled(w: Warehouse) -> DataFrame:
    """Closed orders and their cost per restaurant and month, next to what the daily settlement holds of them.

    Closed orders without a restaurant or a time form groups of their own.
    """
    keys = ["restaurant_id", "year", "month"]
    closed = w.latest_orders.where("final_status = 'CLOSED'").groupBy(
        "restaurant_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")
    ).agg(F.count(F.lit(1)).alias("closed_orders"), F.sum(F.coalesce("cost", F.lit(0))).cast(MONEY_SUM).alias("closed_sum"))
    settled = w.settlement_report.groupBy(
        "restaurant_id", F.year("settlement_date").alias("year"), F.month("settlement_date").alias("month")
    ).agg(F.sum("orders_count").alias("orders"), F.sum("orders_total_sum").alias("total"))
    both = closed.join(settled, same_keys(closed, settled, keys), "left").select(
        *[closed[key] for key in keys], "closed_orders", "closed_sum",
        F.coalesce("orders", F.lit(0)).cast("long").alias("settled_orders"),
        F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("settled_sum"))
    return both.withColumn("unsettled_sum", (F.col("closed_sum") - F.col("settled_sum")).cast(MONEY_SUM))


def unsettled_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sales that the daily settlement leaves out, per restaurant and month."""
    return unsettled(Warehouse(Feeds.from_folder(spark, folder)))


def pay_adjustments(w: Warehouse) -> DataFrame:
    """Courier-months that would be paid otherwise if each delivery's latest rating and tip had been loaded."""
    keys = ["courier_id", "settlement_year", "settlement_month"]
    corrected = Warehouse(w.feeds, w.fee_rate, w.tip_share, w.tiers, w.history_start, w.materialize)
    for name in ("latest_orders", "dim_orders", "sales_lines", "dim_couriers"):  # not touched by corrections
        corrected.__dict__[name] = getattr(w, name)
    rows = w.feeds.delivery_api.select(*w.first_deliveries.columns)
    corrected.__dict__["first_deliveries"] = latest_per_key(rows, ["delivery_id"], ["fetched_at"])
    paid = w.courier_ledger.select(*keys, F.col("courier_reward_sum").alias("paid"))
    due = corrected.courier_ledger.select(*keys, F.col("courier_reward_sum").alias("due"))
    both = paid.join(due, keys, "full_outer").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("decimal(14,2)").alias(f"{name}_sum") for c, name in (("paid", "paid"), ("due", "corrected"))])
    return both.where("paid_sum <> corrected_sum").withColumn(
        "adjustment", (F.col("corrected_sum") - F.col("paid_sum")).cast("decimal(14,2)"))


def courier_pay_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """What couriers are still owed, or were overpaid, once corrected ratings and tips count."""
    return pay_adjustments(Warehouse(Feeds.from_folder(spark, folder)))


LOYALTY_PAYLOAD = (
    "user_id long, payment_sum decimal(38,10), granted_sum decimal(38,10), balance_change decimal(38,10), rank_id long"
)


def loyalty_events(events: DataFrame) -> DataFrame:
    """Outbox rows with their payload's fields and a ``reason`` where no account can take them:
    ``malformed_json`` (not one complete object) or ``missing_user_id`` (absent or not a whole number)."""
    parsed = F.try_parse_json("event_value")
    is_object = parsed.isNotNull() & F.ltrim("event_value", F.lit(" \t\r\n")).startswith("{")
    id_type = F.schema_of_variant(F.try_variant_get(parsed, "$.user_id", "variant"))
    reason = F.when(~F.coalesce(is_object, F.lit(False)), "malformed_json").when(
        F.coalesce(id_type, F.lit("")) != "BIGINT", "missing_user_id")
    return events.select("*", reason.alias("reason"), F.from_json("event_value", LOYALTY_PAYLOAD).alias("p")).select(
        *events.columns, "reason", "p.*")


def accounts(users: DataFrame, events: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per loyalty user, from events as :func:`loyalty_events` gives them.

    Sums and the latest rank do not depend on the order in which events arrive.
    """
    def total(column: str, kind: str):
        return F.sum(F.when(F.col("event_type") == kind, F.col(column)))

    usable = events.where("reason is null")
    is_rank = F.col("event_type") == "user_rank"
    sums = usable.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "bonus_transaction").alias("payments"),
        total("payment_sum", "bonus_transaction").alias("bonus_paid"),
        total("granted_sum", "bonus_transaction").alias("bonus_earned"),
        total("balance_change", "user_balance_change").alias("balance_change"),
        F.max(F.when(is_rank, F.struct("event_ts", "id", "rank_id")))["rank_id"].alias("rank_id"),
    )
    names = ranks.select(F.col("id").alias("r_id"), F.col("name").alias("rank_name"))
    found = users.join(sums, users["id"] == sums["user_id"], "left").join(names, F.col("rank_id") == F.col("r_id"), "left")
    return found.select(
        users["id"].alias("loyalty_user_id"), "order_user_id", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("bonus_paid", "bonus_earned", "balance_change")],
        "rank_id", "rank_name")


def loyalty_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Standing of every loyalty user.  Events that no account can take are set aside with the reason."""
    feeds = Feeds.from_folder(spark, folder)
    root = new_work_folder(spark, "loyalty-accounts")
    loyalty_events(feeds.bonus_events).write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    events.where("reason is not null").select("id", "event_ts", "event_type", "reason", "event_value").write.parquet(f"{root}/set_aside")
    return accounts(feeds.bonus_users, events, feeds.bonus_ranks)
