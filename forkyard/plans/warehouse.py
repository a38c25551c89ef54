"""The warehouse as one set of lazy DataFrames built from the raw feeds.

``Warehouse(feeds)`` exposes every detail table and mart as a property.  The
properties only declare plans; nothing runs until an action, so a query that
needs the settlement mart compiles the whole chain (latest documents, the
dimensions it touches, the sales fact, the mart) into one Catalyst plan with
pruned columns, pushed-down filters and shared exchanges.

Definitions, in dependency order:

* latest order version: per order id, the row with the greatest ``update_ts``;
  the order time is its ``date`` truncated to the second.
* dim_users (Type 1), dim_restaurants, dim_couriers, dim_products (Type 2 with
  half-open ``[active_from, active_to)`` intervals), dim_timestamps.
* dim_orders and dim_deliveries resolve their links; rows that cannot be
  resolved are left out (see :mod:`forkyard.plans.checks` for why).
* fct_product_sales matches order items to loyalty payments; fct_order_deliveries
  links deliveries to orders.
* settlement_report and courier_ledger summarise the facts in exact decimals,
  rounding half up once per stored amount.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkyard.functions.json import parse_bonus_transactions
from forkyard.functions.keys import surrogate_key
from forkyard.functions.money import dec, mean_half_up, to_exact, to_money
from forkyard.functions.time import HISTORY_START, calendar_parts, ntz, second_text, to_second
from forkyard.operators.asof import join_as_of
from forkyard.operators.latest import first_per_key, latest_per_key
from forkyard.operators.scd import change_points, versions
from forkyard.schemas import RATE
from forkyard.sources.feeds import Feeds
from forkyard.sources.tables import new_work_folder

FINISHED = ("CLOSED", "CANCELLED")


@dataclass(frozen=True)
class Tier:
    """A payout tier: applies when the monthly mean rating is at least ``min_rate``."""

    min_rate: Decimal | None
    percent: int
    floor: Decimal


# Courier payout tiers, best first: mean rating threshold, percent of the order
# total, minimum payout per order.  The last tier has no threshold.
COURIER_TIERS = (
    Tier(Decimal("4.9"), 10, Decimal("200")),
    Tier(Decimal("4.5"), 8, Decimal("175")),
    Tier(Decimal("4"), 7, Decimal("150")),
    Tier(None, 5, Decimal("100")),
)
# Share of an order's total kept as the processing fee.
PROCESSING_FEE = Decimal("0.25")
# Share of a tip paid on to the courier.
TIP_SHARE = Decimal("0.95")


def tier_percent(rate_sum: Column, deliveries: Column, tiers=COURIER_TIERS) -> Column:
    """The tier percent chosen by the exact mean ``rate_sum / deliveries``.

    The comparison is ``rate_sum >= threshold * deliveries``, so a mean just
    under a threshold never rounds up into the better tier.
    """
    expr = None
    for t in tiers:
        value = F.lit(t.percent)
        if t.min_rate is None:
            expr = value if expr is None else expr.otherwise(value)
            break
        cond = rate_sum >= dec(t.min_rate, 6, 2) * deliveries.cast("decimal(20,0)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def tier_floor(percent: Column, tiers=COURIER_TIERS) -> Column:
    expr = None
    for t in tiers:
        value = dec(t.floor, 10, 2)
        cond = percent == t.percent
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def settlement(lines: DataFrame, fee_rate: Decimal = PROCESSING_FEE) -> DataFrame:
    """The daily restaurant settlement from sales lines joined to their orders.

    ``lines`` needs ``order_key, restaurant_id, restaurant_name, order_ts,
    order_status, total_sum, bonus_payment, bonus_grant``; only CLOSED orders
    count.  Amounts are summed per order, then per restaurant and day, and
    rounded half up once.  The name is that of the day's latest order.
    """
    fee = dec(fee_rate, 4, 2)
    closed = lines.where(F.col("order_status") == "CLOSED")
    per_order = closed.groupBy("order_key").agg(
        F.max("restaurant_id").alias("restaurant_id"),
        F.max("restaurant_name").alias("restaurant_name"),
        F.max("order_ts").alias("order_ts"),
        F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
        F.sum(fee * F.col("total_sum")).alias("fee"),
        F.sum(F.col("total_sum") - fee * F.col("total_sum") - F.col("bonus_payment")).alias("reward"),
    )
    per_day = per_order.groupBy("restaurant_id", F.to_date("order_ts").alias("settlement_date")).agg(
        F.max_by("restaurant_name", F.struct("order_ts", "order_key")).alias("restaurant_name"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total").alias("total"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
        F.sum("fee").alias("fee"),
        F.sum("reward").alias("reward"),
    )
    return per_day.select(
        "restaurant_id", "restaurant_name", "settlement_date",
        F.col("orders_count").cast("int").alias("orders_count"),
        to_money(F.col("total")).alias("orders_total_sum"),
        to_money(F.col("bonus_payment")).alias("orders_bonus_payment_sum"),
        to_money(F.col("bonus_grant")).alias("orders_bonus_granted_sum"),
        to_money(F.col("fee")).alias("order_processing_fee"),
        to_money(F.col("reward")).alias("restaurant_reward_sum"),
    )


def sales_with_orders(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored sales fact rows with the status, time and restaurant name of their order."""
    o = orders.select(F.col("order_key").alias("o_key"), "order_status", "order_ts", "restaurant_name")
    return facts.join(o, facts["order_key"] == o["o_key"], "inner").drop("o_key")


# Tables that several later tables read.  They are written once when first used,
# so a mart query computes each of them once instead of once per branch.
SHARED = ("latest_orders", "dim_orders", "sales_lines", "ledger_rows")


class Warehouse:
    """Detail tables and marts derived from one set of feeds."""

    def __init__(self, feeds: Feeds, fee_rate: Decimal = PROCESSING_FEE, tip_share: Decimal = TIP_SHARE,
                 tiers=COURIER_TIERS, history_start=HISTORY_START, materialize: tuple[str, ...] = SHARED):
        """``materialize`` names tables to write once to the shared folder and read
        back the first time they are used, when several later tables read them."""
        self.feeds = feeds
        self.materialize = materialize
        self._scratch: str | None = None
        self.fee_rate = fee_rate
        self.tip_share = tip_share
        self.tiers = tiers
        self.history_start = history_start

    # ------------------------------------------------------------------ sources

    def _maybe_materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write a shared table once to a fresh folder under the shared checkpoint folder
        and read it back, so later tables start from the written copy (one job, and a
        lost executor only reruns the write)."""
        if name not in self.materialize:
            return df
        if self._scratch is None:
            self._scratch = new_work_folder(df.sparkSession, "warehouse-shared")
        path = f"{self._scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def latest_orders(self) -> DataFrame:
        """Latest version of each order: ``_id, date, order_ts, final_status, user_id,
        restaurant_id, order_items, cost, update_ts``."""
        o = self.feeds.order_docs.select(
            "_id", "date", "final_status",
            F.col("user.id").alias("user_id"), F.col("restaurant.id").alias("restaurant_id"),
            "order_items", "cost", "update_ts",
        )
        latest = latest_per_key(o, ["_id"], ["update_ts"]).withColumn("order_ts", to_second("date"))
        return self._maybe_materialize("latest_orders", latest)

    @cached_property
    def staged_transactions(self) -> DataFrame:
        """``bonus_transaction`` outbox rows as text: ``event_id, event_ts, event_value``."""
        e = self.feeds.bonus_events.where(F.col("event_type") == "bonus_transaction")
        # As staged: one row per outbox id.  The aggregation also keeps predicates on
        # parsed fields (inferred by joins and explodes) above it, so the parsing
        # runs on the shuffled partitions rather than in the scan task.
        return latest_per_key(e.select(F.col("id").alias("event_id"), "event_ts", "event_value"),
                              ["event_id"], ["event_ts"])

    @cached_property
    def bonus_transactions(self) -> DataFrame:
        """``bonus_transaction`` outbox rows parsed once: ``event_id, event_ts, event_value,
        reason`` (NULL when usable) and the typed fields."""
        return parse_bonus_transactions(self.staged_transactions)

    @cached_property
    def usable_transactions(self) -> DataFrame:
        """Loyalty transactions for matching.  Unusable ones would carry NULL typed fields and match nothing."""
        if "usable_transactions" not in self.materialize:
            return self.bonus_transactions
        usable = self.bonus_transactions.where(F.col("reason").isNull())
        return self._maybe_materialize("usable_transactions", usable.select(
            "event_id", "order_id", "order_date", "product_payments"))

    @cached_property
    def first_deliveries(self) -> DataFrame:
        """The earliest-fetched row of each delivery id (first write wins)."""
        d = self.feeds.delivery_api.select(
            "delivery_id", "order_id", "order_ts", "courier_id", "delivery_ts", "rate", "tip_sum", "fetched_at"
        )
        return first_per_key(d, ["delivery_id"], ["fetched_at"])

    # --------------------------------------------------------------- dimensions

    @cached_property
    def dim_users(self) -> DataFrame:
        """Type 1: the latest version with both name and login present."""
        u = self.feeds.user_docs.where(F.col("name").isNotNull() & F.col("login").isNotNull())
        latest = latest_per_key(u.select("_id", "update_ts", "name", "login"), ["_id"], ["update_ts"])
        return latest.select(
            surrogate_key("_id").alias("user_key"),
            F.col("_id").alias("user_id"),
            F.col("name").alias("user_name"),
            F.col("login").alias("user_login"),
        )

    @cached_property
    def rejected_user_versions(self) -> DataFrame:
        """User versions refused by the dimension because name or login is NULL."""
        u = self.feeds.user_docs.where(F.col("name").isNull() | F.col("login").isNull())
        reason = F.when(F.col("name").isNull(), F.lit("name_missing")).otherwise(F.lit("login_missing"))
        return u.withColumn("reason", reason)

    @cached_property
    def restaurant_first_order(self) -> DataFrame:
        o = self.feeds.order_docs.select(
            F.col("restaurant.id").alias("restaurant_id"), "_id", to_second("date").alias("order_ts")
        ).where(F.col("restaurant_id").isNotNull())
        return o.groupBy("restaurant_id").agg(
            F.min("order_ts").alias("first_order_ts"), F.count_distinct("_id").alias("orders")
        )

    @cached_property
    def restaurant_versions(self) -> DataFrame:
        """Restaurant history with ``version`` numbers, first version back-dated to the earliest order."""
        r = self.feeds.restaurant_docs.select(
            F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), "update_ts"
        )
        starts = change_points(r, ["restaurant_id"], "update_ts", ["restaurant_name"])
        starts = starts.join(self.restaurant_first_order.select("restaurant_id", "first_order_ts"),
                             "restaurant_id", "left")
        v = versions(starts, ["restaurant_id"], "update_ts",
                     first_from=F.least(F.col("update_ts"), F.col("first_order_ts")))
        return v.select(
            surrogate_key("restaurant_id", "version").alias("restaurant_key"),
            "restaurant_id", "version", "restaurant_name", "active_from", "active_to",
        )

    @cached_property
    def dim_restaurants(self) -> DataFrame:
        return self.restaurant_versions.drop("version")

    @cached_property
    def courier_versions(self) -> DataFrame:
        """Courier history; a change takes effect at the fetch that first shows it."""
        c = self.feeds.courier_api.select(
            F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"), "fetched_at"
        )
        starts = change_points(c, ["courier_id"], "fetched_at", ["courier_name"])
        v = versions(starts, ["courier_id"], "fetched_at", first_from=ntz(self.history_start))
        return v.select(
            surrogate_key("courier_id", "version").alias("courier_key"),
            "courier_id", "version", "courier_name", "active_from", "active_to",
        )

    @cached_property
    def dim_couriers(self) -> DataFrame:
        return self.courier_versions.drop("version")

    @cached_property
    def order_times(self) -> DataFrame:
        """``final_status`` and ``order_ts`` of each order's latest version.  Where nothing else of
        the orders is needed, only these columns are read and nothing is written."""
        if "latest_orders" in self.__dict__:
            return self.latest_orders.select("final_status", "order_ts")
        o = self.feeds.order_docs.select("_id", "date", "final_status", "update_ts")
        return latest_per_key(o, ["_id"], ["update_ts"]).select("final_status", to_second("date").alias("order_ts"))

    @cached_property
    def dim_timestamps(self) -> DataFrame:
        finished = self.order_times.where(F.col("final_status").isin(*FINISHED)).select(F.col("order_ts").alias("ts"))
        delivered = self.feeds.delivery_api.select(F.col("delivery_ts").alias("ts"))
        ts = finished.unionByName(delivered).where(F.col("ts").isNotNull()).distinct()
        parts = calendar_parts("ts")
        return ts.select(
            surrogate_key(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("timestamp_key"),
            "ts", *[c.alias(n) for n, c in parts.items()],
        )

    @cached_property
    def order_items(self) -> DataFrame:
        """Items of each order's latest version, with their 0-based position."""
        lo = self.latest_orders.select("_id", "restaurant_id", "order_ts", "update_ts", "final_status",
                                       F.posexplode("order_items").alias("item_pos", "item"))
        return lo.select(
            F.col("_id").alias("order_id"), "item_pos", "restaurant_id", "order_ts", "update_ts", "final_status",
            F.col("item.id").alias("product_id"), F.col("item.name").alias("product_name"),
            F.col("item.price").alias("price"), F.col("item.quantity").alias("quantity"),
        )

    @cached_property
    def product_versions(self) -> DataFrame:
        """Product history per (restaurant, product) from the items of latest order versions."""
        obs = self.order_items.where(F.col("product_id").isNotNull()).select(
            "restaurant_id", "product_id", "product_name", F.col("price").alias("product_price"), "update_ts"
        )
        keys = ["restaurant_id", "product_id"]
        starts = change_points(obs, keys, "update_ts", ["product_name", "product_price"])
        v = versions(starts, keys, "update_ts", first_from=ntz(self.history_start))
        return v.select(
            surrogate_key("restaurant_id", "product_id", "version").alias("product_key"),
            "restaurant_id", "product_id", "version", "product_name", "product_price", "active_from", "active_to",
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.product_versions.drop("version")

    @cached_property
    def order_links(self) -> DataFrame:
        """Latest order versions with their restaurant version (if any) and link flags."""
        lo = self.latest_orders.select("_id", "final_status", "user_id", "restaurant_id", "order_ts")
        users = self.dim_users.select(F.col("user_id").alias("u_id"), F.lit(True).alias("user_known"))
        rest = self.dim_restaurants.select(
            F.col("restaurant_id").alias("r_id"), F.col("restaurant_name"), "restaurant_key",
            F.col("active_from").alias("r_from"), F.col("active_to").alias("r_to"),
        )
        ts = self.dim_timestamps.select(F.col("ts").alias("t_ts"), F.lit(True).alias("ts_known"))
        j = lo.join(users, lo["user_id"] == users["u_id"], "left")
        j = join_as_of(j, rest, [("restaurant_id", "r_id")], "order_ts", how="left", active_from="r_from",
                       active_to="r_to")
        j = j.join(ts, j["order_ts"] == ts["t_ts"], "left")
        return j.select(
            "_id", "final_status", "user_id", "restaurant_id", "order_ts", "restaurant_name", "restaurant_key",
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.col("r_id").isNotNull().alias("restaurant_known"),
            F.coalesce("ts_known", F.lit(False)).alias("ts_known"),
        )

    @cached_property
    def dim_orders(self) -> DataFrame:
        """Orders whose user, restaurant version and timestamp all resolve."""
        ok = self.order_links.where(F.col("user_known") & F.col("restaurant_known") & F.col("ts_known"))
        return self._maybe_materialize("dim_orders", ok.select(
            F.col("_id").alias("order_key"), F.col("final_status").alias("order_status"),
            "user_id", "restaurant_id", "restaurant_name", "order_ts",
        ))

    @cached_property
    def delivery_links(self) -> DataFrame:
        """First-fetched deliveries with the courier version holding their delivery time."""
        cour = self.dim_couriers.select(
            F.col("courier_id").alias("c_id"), "courier_name", "courier_key",
            F.col("active_from").alias("c_from"), F.col("active_to").alias("c_to"),
        )
        return join_as_of(self.first_deliveries, cour, [("courier_id", "c_id")], "delivery_ts", how="left",
                          active_from="c_from", active_to="c_to")

    @cached_property
    def dim_deliveries(self) -> DataFrame:
        d = self.delivery_links.where(F.col("c_id").isNotNull())
        return d.select(F.col("delivery_id").alias("delivery_key"), "courier_id", "courier_name", "delivery_ts")

    # -------------------------------------------------------------------- facts

    @cached_property
    def matched_payments(self) -> DataFrame:
        """One payment per (order, product): order id, product id and order-date text equal;
        lowest event id, then item position, then payment position wins."""
        orders = self.latest_orders.select(
            F.col("_id").alias("order_id"), "restaurant_id", "order_ts", "order_items",
            second_text("order_ts").alias("order_date"),
        )
        events = self.usable_transactions.select(
            "event_id", "order_id", F.col("order_date").alias("event_date"), "product_payments")
        # Orders meet their events whole; items and payments are compared inside the joined row.  Dates are compared
        # as a range: an equality would become part of the join key, and the result be dealt out anew by order id later.
        both = orders.join(events, "order_id").where(F.col("order_date").between(F.col("event_date"), F.col("event_date")))
        items = both.select("*", F.posexplode("order_items").alias("item_pos", "item")).drop("order_items")
        pairs = items.select("*", F.posexplode("product_payments").alias("pay_pos", "pay")).where(
            F.col("item.id") == F.col("pay.product_id")
        )
        rows = pairs.select(
            "order_id", F.col("item.id").alias("product_id"), "event_id", "item_pos", "pay_pos",
            F.col("item.quantity").alias("quantity"), F.col("item.price").alias("price"),
            F.col("pay.bonus_payment").alias("bonus_payment"), F.col("pay.bonus_grant").alias("bonus_grant"),
            "restaurant_id", "order_ts",
        )
        return first_per_key(rows, ["order_id", "product_id"], ["event_id", "item_pos", "pay_pos"])

    @cached_property
    def linked_lines(self) -> DataFrame:
        """Sales lines with ``linked_ts``, the time that the order dimension holds for their order."""
        orders = self.dim_orders.select(
            F.col("order_key"), F.col("order_status"), F.col("restaurant_name"), F.col("order_ts").alias("linked_ts"),
        )
        m = self.matched_payments.join(orders, self.matched_payments["order_id"] == orders["order_key"], "inner")
        prod = self.dim_products.select(
            F.col("restaurant_id").alias("p_rid"), F.col("product_id").alias("p_pid"),
            F.col("product_name"), "product_key",
            F.col("active_from").alias("p_from"), F.col("active_to").alias("p_to"),
        )
        j = join_as_of(m, prod, [("restaurant_id", "p_rid"), ("product_id", "p_pid")], "order_ts",
                       active_from="p_from", active_to="p_to")
        return j.select(
            "order_key", "product_id", "restaurant_id", "product_name",
            F.col("quantity").alias("count"), "price",
            to_money(F.col("quantity") * F.col("price")).alias("total_sum"),
            to_money(F.col("bonus_payment")).alias("bonus_payment"),
            to_money(F.col("bonus_grant")).alias("bonus_grant"),
            "order_ts", "order_status", "restaurant_name", "product_key", "linked_ts",
        )

    @cached_property
    def sales_lines(self) -> DataFrame:
        """The product sales fact with the order's status and time carried along."""
        return self._maybe_materialize("sales_lines", self.linked_lines.drop("linked_ts"))

    @cached_property
    def fct_product_sales(self) -> DataFrame:
        return self.sales_lines.select(
            "order_key", "product_id", "restaurant_id", "product_name", "count", "price", "total_sum",
            "bonus_payment", "bonus_grant",
        )

    @cached_property
    def delivery_fact_rows(self) -> DataFrame:
        """Loaded deliveries whose order is in dim_orders, before the NULL rate/tip quarantine."""
        d = self.delivery_links.where(F.col("c_id").isNotNull())
        orders = self.dim_orders.select("order_key")
        return d.join(orders, d["order_id"] == orders["order_key"], "left_semi")

    @cached_property
    def fct_order_deliveries(self) -> DataFrame:
        return self.delivered_orders.select("delivery_key", "order_key", "tip_sum", "rate")

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """The delivery fact with the courier and time of each delivery."""
        d = self.delivery_fact_rows.where(F.col("rate").isNotNull() & F.col("tip_sum").isNotNull())
        return d.select(
            F.col("delivery_id").alias("delivery_key"), F.col("order_id").alias("order_key"), "courier_id",
            "courier_name", "delivery_ts", F.col("rate").cast(RATE).alias("rate"), "tip_sum",
        )

    @cached_property
    def quarantined_events(self) -> DataFrame:
        """Loyalty transactions whose JSON cannot be used, with the reason."""
        return self.bonus_transactions.where(F.col("reason").isNotNull()).select(
            "event_id", "event_ts", "reason", "event_value"
        )

    @cached_property
    def quarantined_deliveries(self) -> DataFrame:
        d = self.delivery_fact_rows.where(F.col("rate").isNull() | F.col("tip_sum").isNull())
        reason = F.when(F.col("rate").isNull(), F.lit("rate_missing")).otherwise(F.lit("tip_missing"))
        return d.select("delivery_id", "order_id", "rate", "tip_sum", reason.alias("reason"))

    # -------------------------------------------------------------------- marts

    @cached_property
    def order_totals(self) -> DataFrame:
        """Each order's sales total with the year and month of its order time."""
        per_order = self.sales_lines.groupBy("order_key").agg(
            F.sum("total_sum").alias("total"), F.max("order_ts").alias("order_ts")
        )
        return per_order.select(
            "order_key",
            F.year("order_ts").alias("settlement_year"),
            F.month("order_ts").alias("settlement_month"),
            F.col("total").cast("decimal(14,2)").alias("orders_total_sum"),
        )

    @cached_property
    def settlement_report(self) -> DataFrame:
        return settlement(self.sales_lines, self.fee_rate)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """Delivered orders that have sales: one row per (delivery, order)."""
        rows = self.delivered_orders.join(self.order_totals, "order_key")
        return self._maybe_materialize("ledger_rows", rows.select(
            "delivery_key", "order_key", "courier_id", "courier_name", "delivery_ts", "settlement_year",
            "settlement_month", F.col("orders_total_sum").alias("total"), "rate", "tip_sum",
        ))

    @cached_property
    def courier_monthly_rating(self) -> DataFrame:
        keys = ["courier_id", "settlement_year", "settlement_month"]
        m = self.ledger_rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("deliveries"), F.sum("rate").alias("rate_sum")
        )
        return m.select(
            *keys, "deliveries",
            F.col("rate_sum").cast("decimal(14,2)").alias("rate_sum"),
            mean_half_up(F.col("rate_sum"), F.col("deliveries")).cast(RATE).alias("rate_avg"),
            tier_percent(F.col("rate_sum"), F.col("deliveries"), self.tiers).alias("tier_percent"),
        )

    @cached_property
    def courier_order_payout(self) -> DataFrame:
        keys = ["courier_id", "settlement_year", "settlement_month"]
        tiers = self.courier_monthly_rating.select(*keys, "tier_percent")
        rows = self.ledger_rows.join(tiers, keys, "inner")
        pct = F.col("tier_percent").cast("decimal(3,0)") / dec(100, 3, 0)
        payout = F.greatest(pct * F.col("total"), tier_floor(F.col("tier_percent"), self.tiers))
        reward = payout + dec(self.tip_share, 3, 2) * F.col("tip_sum")
        return rows.select(
            "delivery_key", "order_key", "courier_id", "courier_name", "delivery_ts", "settlement_year",
            "settlement_month", F.col("total").alias("orders_total_sum"), "tier_percent", "rate", "tip_sum",
            to_exact(payout).alias("payout"), to_exact(reward).alias("reward"),
        )

    @cached_property
    def courier_ledger(self) -> DataFrame:
        keys = ["courier_id", "settlement_year", "settlement_month"]
        fee = dec(self.fee_rate, 4, 2)
        p = self.courier_order_payout
        agg = p.groupBy(*keys).agg(
            F.max_by("courier_name", F.struct("delivery_ts", "delivery_key")).alias("courier_name"),
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("orders_total_sum").alias("total"),
            F.sum("rate").alias("rate_sum"),
            F.sum(fee * F.col("orders_total_sum")).alias("fee"),
            F.sum("payout").alias("payout"),
            F.sum("tip_sum").alias("tips"),
            F.sum("reward").alias("reward"),
        )
        return agg.select(
            "courier_id", "courier_name",
            F.col("settlement_year").cast("int").alias("settlement_year"),
            F.col("settlement_month").cast("int").alias("settlement_month"),
            F.col("orders_count").cast("int").alias("orders_count"),
            to_money(F.col("total")).alias("orders_total_sum"),
            mean_half_up(F.col("rate_sum"), F.col("orders_count")).cast(RATE).alias("rate_avg"),
            to_money(F.col("fee")).alias("order_processing_fee"),
            to_money(F.col("payout")).alias("courier_order_sum"),
            to_money(F.col("tips")).alias("courier_tips_sum"),
            to_money(F.col("reward")).alias("courier_reward_sum"),
        )
