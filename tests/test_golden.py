"""A five-order business worked by hand through both marts.

The orders, events and deliveries are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from forkyard.plans.warehouse import Warehouse
from forkyard.schemas import FEEDS
from forkyard.sources.feeds import Feeds


def t(s):
    return dt.datetime.fromisoformat(s)


def item(pid, name, price, qty):
    return (pid, name, D(price), qty)


PRODUCTS = {"p1": ("Борщ", "500.00"), "p2": ("Pie", "250.50")}

ORDERS = [
    ("o1", "2024-03-01 12:00:00", "CLOSED", [("p1", 2), ("p2", 1)]),
    ("o2", "2024-03-01 18:30:00", "CLOSED", [("p1", 6)]),
    ("o3", "2024-03-31 23:50:00", "CANCELLED", [("p2", 4)]),
    ("o4", "2024-03-02 10:00:00", "CLOSED", [("p1", 1)]),
    ("o5", "2024-03-03 09:00:00", "OPEN", [("p1", 1)]),
]

EVENTS = {
    "o1": [("p1", 100, 45), ("p2", 0, 12.53)],
    "o2": [("p1", 0, 150)],
    "o3": [("p2", 0, 0)],
    "o5": [("p1", 0, 25)],
}

DELIVERIES = [
    ("d1", "o1", "c1", "2024-03-01 12:40:00", 5, "100.00"),
    ("d2", "o2", "c1", "2024-03-01 19:10:00", 4, "0.00"),
    ("d3", "o3", "c2", "2024-04-01 00:20:00", 3, "10.10"),
    ("d4", "o4", "c1", "2024-03-02 10:30:00", 1, "50.00"),
]


@pytest.fixture(scope="module")
def wh(spark):
    orders = []
    for oid, date, status, lines in ORDERS:
        items = [item(p, PRODUCTS[p][0], PRODUCTS[p][1], q) for p, q in lines]
        cost = sum(D(PRODUCTS[p][1]) * q for p, q in lines)
        orders.append((oid, t(date), status, ("u1",), ("r1",), items, cost, cost, D(0), D(0), None,
                       t(date) + dt.timedelta(hours=1)))
    events = []
    for n, (oid, pays) in enumerate(EVENTS.items(), start=1):
        date = next(o[1] for o in ORDERS if o[0] == oid)
        body = {"user_id": 1, "order_id": oid, "order_date": date,
                "product_payments": [{"product_id": p, "bonus_payment": b, "bonus_grant": g} for p, b, g in pays]}
        events.append((n, t(date), "bonus_transaction", json.dumps(body)))
    order_time = {oid: t(date) for oid, date, _, _ in ORDERS}
    deliveries = [
        (d, o, order_time[o], c, "addr", t(ts), r, D("1.00"), D(tip), t("2024-04-02 00:00:00"))
        for d, o, c, ts, r, tip in DELIVERIES
    ]
    feeds = Feeds(
        order_docs=spark.createDataFrame(orders, FEEDS["order_docs"]),
        restaurant_docs=spark.createDataFrame([("r1", "Dacha", [], t("2024-01-01 00:00:00"))],
                                              FEEDS["restaurant_docs"]),
        user_docs=spark.createDataFrame([("u1", "Anna", "anna", t("2024-01-01 00:00:00"))], FEEDS["user_docs"]),
        courier_api=spark.createDataFrame(
            [("c1", "Ivan", t("2024-01-01 03:00:00")), ("c2", "Olga", t("2024-01-01 03:00:00"))],
            FEEDS["courier_api"]),
        delivery_api=spark.createDataFrame(deliveries, FEEDS["delivery_api"]),
        bonus_events=spark.createDataFrame(events, FEEDS["bonus_events"]),
    )
    return Warehouse(feeds)


def test_detail_counts(wh):
    assert wh.dim_timestamps.count() == 8
    assert wh.dim_products.count() == 2
    assert wh.dim_orders.count() == 4
    assert wh.dim_deliveries.count() == 4
    assert wh.fct_product_sales.count() == 4
    assert wh.fct_order_deliveries.count() == 4


def test_settlement(wh):
    rows = [r.asDict() for r in wh.settlement_report.collect()]
    assert rows == [{
        "restaurant_id": "r1", "restaurant_name": "Dacha", "settlement_date": dt.date(2024, 3, 1),
        "orders_count": 2, "orders_total_sum": D("4250.50"), "orders_bonus_payment_sum": D("100.00"),
        "orders_bonus_granted_sum": D("207.53"), "order_processing_fee": D("1062.63"),
        "restaurant_reward_sum": D("3087.88"),
    }]


def test_courier_ledger(wh):
    rows = {r["courier_id"]: r.asDict() for r in wh.courier_ledger.collect()}
    assert set(rows) == {"c1", "c2"}
    c1, c2 = rows["c1"], rows["c2"]
    assert (c1["settlement_year"], c1["settlement_month"], c1["orders_count"]) == (2024, 3, 2)
    assert (c1["orders_total_sum"], c1["rate_avg"], c1["order_processing_fee"]) == (D("4250.50"), D("4.50"),
                                                                                    D("1062.63"))
    assert (c1["courier_order_sum"], c1["courier_tips_sum"], c1["courier_reward_sum"]) == (D("415.00"),
                                                                                           D("100.00"), D("510.00"))
    # o3 is cancelled and delivered in April, yet pays c2 in the month of the order.
    assert (c2["settlement_month"], c2["orders_total_sum"], c2["rate_avg"]) == (3, D("1002.00"), D("3.00"))
    assert (c2["courier_order_sum"], c2["courier_tips_sum"], c2["courier_reward_sum"]) == (D("100.00"),
                                                                                           D("10.10"), D("109.60"))
