"""Reports on orders as they stand now: how fast they are handled, and which customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkyard.operators.latest import latest_per_key
from forkyard.operators.quantiles import exact_quantiles
from forkyard.sources.feeds import read_feed


def status_stays(statuses: Column) -> Column:
    """Finished stays of one order, as ``(status, seconds)``, from its log of statuses.

    Entries without a status or a time are skipped and repeats of a status in a row are one stay.
    A stay ends when the next one starts, so the last one is left out.
    """
    logged = F.transform(statuses, lambda s, i: F.struct(s["dttm"].alias("since"), i.alias("i"), s["status"].alias("status")))
    logged = F.array_sort(F.filter(logged, lambda s: s["since"].isNotNull() & s["status"].isNotNull()))
    starts = F.filter(logged, lambda s, i: ~s["status"].eqNullSafe(F.get(logged, i - 1)["status"]))

    def stay(start: Column, i: Column) -> Column:
        lasted = F.get(starts, i + 1)["since"] - start["since"]
        return F.struct(start["status"].alias("status"), lasted.cast("interval second").cast("decimal(18,6)").alias("seconds"))

    return F.filter(F.transform(starts, stay), lambda s: s["seconds"].isNotNull())


def status_times(orders: DataFrame) -> DataFrame:
    """How long each restaurant's orders stay in every status: median, 95th percentile and longest, in seconds."""
    rows = orders.select("_id", "update_ts", F.col("restaurant.id").alias("restaurant_id"), "statuses")
    latest = latest_per_key(rows, ["_id"], ["update_ts"])
    stays = latest.select("restaurant_id", F.inline(status_stays(F.col("statuses"))))
    return exact_quantiles(stays, ["restaurant_id", "status"], "seconds", [50, 95]).select(
        "restaurant_id", "status", F.col("n").alias("stays"), F.col("q50").alias("median_seconds"),
        F.col("q95").alias("p95_seconds"), F.col("top").alias("max_seconds"))


def order_status_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time that orders spend in every status, per restaurant, to find slow kitchens and slow deliveries."""
    return status_times(read_feed(spark, folder, "order_docs"))


def retention(orders: DataFrame) -> DataFrame:
    """Customers, orders and sales in each month after a customer's first closed order.

    Customers are grouped by the month of that first order.
    """
    rows = orders.select("_id", "update_ts", "final_status", F.col("user.id").alias("user_id"), "date", "cost")
    latest = latest_per_key(rows, ["_id"], ["update_ts"])
    closed = latest.where("final_status = 'CLOSED' and user_id is not null and date is not null")
    months = closed.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("cost", F.lit(0))).alias("sales"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("sales").cast("decimal(18,2)").alias("sales_sum"))
    # Every customer of a cohort ordered in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "orders", "sales_sum")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back, and what they spend, in each month after their first order."""
    return retention(read_feed(spark, folder, "order_docs"))
