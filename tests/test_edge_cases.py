"""Edge cases of the marts and the order dimension on tiny made-up feeds."""

import datetime as dt
import json
from decimal import Decimal as D

from forkyard.plans.warehouse import Warehouse
from forkyard.schemas import FEEDS
from forkyard.sources.feeds import Feeds


def t(s):
    return dt.datetime.fromisoformat(s)


def feeds(spark, orders, restaurants, couriers=(), deliveries=(), events=None, users=(("u1", "Ann", "ann"),)):
    """orders: (id, date, status, restaurant, [(product, price, qty)], update_ts)."""
    order_rows = [
        (oid, t(date), status, ("u1",), (rid,), [(p, f"name {p}", D(price), q) for p, price, q in items],
         D(0), D(0), D(0), D(0), None, t(upd))
        for oid, date, status, rid, items, upd in orders
    ]
    if events is None:  # one matching loyalty event per order
        events = [(oid, date, [(p, 0, 1) for p, _, _ in items]) for oid, date, _, _, items, _ in orders]
    event_rows = [
        (n, t("2024-01-01 00:00:00"), "bonus_transaction", json.dumps(
            {"user_id": 1, "order_id": oid, "order_date": date,
             "product_payments": [{"product_id": p, "bonus_payment": b, "bonus_grant": g} for p, b, g in pays]}))
        for n, (oid, date, pays) in enumerate(events, start=1)
    ]
    order_time = {o[0]: t(o[1]) for o in orders}
    delivery_rows = [(d, o, order_time[o], c, "addr", t(ts), rate, D("1.00"), D(tip), t(f))
                     for d, o, c, ts, rate, tip, f in deliveries]
    return Feeds(
        order_docs=spark.createDataFrame(order_rows, FEEDS["order_docs"]),
        restaurant_docs=spark.createDataFrame([(r, n, [], t(u)) for r, n, u in restaurants],
                                              FEEDS["restaurant_docs"]),
        user_docs=spark.createDataFrame([(u, n, lg, t("2023-01-01 00:00:00")) for u, n, lg in users],
                                        FEEDS["user_docs"]),
        courier_api=spark.createDataFrame([(c, n, t(f)) for c, n, f in couriers], FEEDS["courier_api"]),
        delivery_api=spark.createDataFrame(delivery_rows, FEEDS["delivery_api"]),
        bonus_events=spark.createDataFrame(event_rows, FEEDS["bonus_events"]),
    )


R1 = [("r1", "Old", "2023-01-01 00:00:00")]
C1 = [("c1", "Ivan", "2023-01-01 00:00:00")]


def test_two_deliveries_of_one_order_count_twice(spark):
    f = feeds(spark, [("o1", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 13:00:00")],
              R1, C1, [("d1", "o1", "c1", "2024-03-01 12:30:00", 5, "0.00", "2024-03-02 00:00:00"),
                       ("d2", "o1", "c1", "2024-03-01 12:40:00", 5, "0.00", "2024-03-02 00:00:00")])
    (row,) = Warehouse(f).courier_ledger.collect()
    assert (row.orders_count, row.orders_total_sum, row.courier_order_sum) == (2, D("200.00"), D("400.00"))


def test_renames_inside_a_period_give_one_mart_row_named_after_the_latest(spark):
    orders = [("o1", "2024-03-01 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 10:00:00"),
              ("o2", "2024-03-01 20:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 21:00:00")]
    restaurants = R1 + [("r1", "New", "2024-03-01 12:00:00")]
    couriers = C1 + [("c1", "Ivan P", "2024-03-15 00:00:00")]
    deliveries = [("d1", "o1", "c1", "2024-03-01 09:30:00", 5, "0.00", "2024-03-02 00:00:00"),
                  ("d2", "o2", "c1", "2024-03-20 20:30:00", 5, "0.00", "2024-03-21 00:00:00")]
    w = Warehouse(feeds(spark, orders, restaurants, couriers, deliveries))
    (day,) = w.settlement_report.collect()
    assert (day.restaurant_name, day.orders_count) == ("New", 2)
    (month,) = w.courier_ledger.collect()
    assert (month.courier_name, month.orders_count) == ("Ivan P", 2)


def test_a_day_whose_only_order_is_cancelled_has_no_row(spark):
    orders = [("o1", "2024-03-01 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 10:00:00"),
              ("o1", "2024-03-01 09:00:00", "CANCELLED", "r1", [("p1", "100.00", 1)], "2024-03-02 10:00:00"),
              ("o2", "2024-03-02 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-02 10:00:00")]
    days = [r.settlement_date for r in Warehouse(feeds(spark, orders, R1)).settlement_report.collect()]
    assert days == [dt.date(2024, 3, 2)]


def test_an_order_older_than_its_restaurant_still_resolves(spark):
    orders = [("o1", "2022-06-01 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-05-01 10:00:00")]
    w = Warehouse(feeds(spark, orders, [("r1", "Late", "2023-06-01 00:00:00")]))
    (rest,) = w.dim_restaurants.collect()
    assert rest.active_from == t("2022-06-01 09:00:00")
    assert [r.order_key for r in w.dim_orders.collect()] == ["o1"]


def test_date_text_must_match_and_duplicate_lines_take_the_first(spark):
    orders = [("o1", "2024-03-01 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1), ("p1", "100.00", 2)],
               "2024-03-01 10:00:00"),
              ("o2", "2024-03-01 11:00:00", "CLOSED", "r1", [("p2", "50.00", 1)], "2024-03-01 12:00:00")]
    events = [("o1", "2024-03-01 09:00:00", [("p1", 0, 1)]), ("o2", "2024-03-01T11:00:00", [("p2", 0, 1)])]
    sales = Warehouse(feeds(spark, orders, R1, events=events)).fct_product_sales.collect()
    assert [(s["order_key"], s["count"], s["total_sum"]) for s in sales] == [("o1", 1, D("100.00"))]


def test_matched_payments_stay_dealt_out_by_order(spark):
    """Joining them to another table by order id moves that table alone."""
    orders = [("o1", "2024-03-01 09:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 10:00:00")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        paid = Warehouse(feeds(spark, orders, R1), materialize=()).matched_payments
        other = spark.range(10).selectExpr("cast(id as string) as order_id")
        moves = [rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") for rows in (paid, paid.join(other, "order_id"))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert moves[1] == moves[0] + 1
