"""Open balances on tiny made-up feeds, worked by hand."""

import datetime as dt
from decimal import Decimal as D

from forkyard.plans.balances import accounts, loyalty_events, pay_adjustments, unsettled
from forkyard.plans.warehouse import Warehouse
from tests.test_edge_cases import C1, R1, feeds


def test_corrected_rating_and_tip_move_the_month_into_another_tier(spark):
    orders = [("o1", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "1000.00", 5)], "2024-03-01 13:00:00"),
              ("o2", "2024-04-01 12:00:00", "CLOSED", "r1", [("p1", "1000.00", 1)], "2024-04-01 13:00:00")]
    deliveries = [("d1", "o1", "c1", "2024-03-01 12:30:00", 5, "0.00", "2024-03-02 00:00:00"),
                  ("d1", "o1", "c1", "2024-03-01 12:30:00", 1, "10.00", "2024-03-05 00:00:00"),
                  ("d2", "o2", "c1", "2024-04-01 12:30:00", 5, "0.00", "2024-04-02 00:00:00")]
    w = Warehouse(feeds(spark, orders, R1, C1, deliveries))
    (row,) = pay_adjustments(w).collect()
    # 10 % of 5,000 was paid; 5 % and 95 % of the tip were due.
    assert tuple(row) == ("c1", 2024, 3, D("500.00"), D("259.50"), D("-240.50"))
    assert w.courier_ledger.count() == 2


def test_closed_orders_without_payments_stay_open(spark):
    orders = [("o1", "2024-03-01 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-01 13:00:00"),
              ("o2", "2024-03-02 12:00:00", "CLOSED", "r1", [("p1", "100.00", 1)], "2024-03-02 13:00:00"),
              ("o3", "2024-03-02 12:00:00", "CLOSED", None, [("p1", "100.00", 1)], "2024-03-02 13:00:00")]
    f = feeds(spark, orders, R1, events=[("o1", "2024-03-01 12:00:00", [("p1", 0, 1)])])
    f = f.replace(order_docs=f.order_docs.withColumn("cost", f.order_docs["order_items"][0]["price"]))
    found = {r.restaurant_id: tuple(r)[1:] for r in unsettled(Warehouse(f)).collect()}
    assert found == {"r1": (2024, 3, 2, D("200.00"), 1, D("100.00"), D("100.00")),
                     None: (2024, 3, 1, D("100.00"), 0, D("0.00"), D("100.00"))}


def test_loyalty_accounts(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    events = [
        (1, late, "user_rank", '{"user_id": 7, "rank_id": 3}'),
        (9, early, "user_rank", '{"user_id": 7, "rank_id": 2}'),
        (2, early, "bonus_transaction", '{"user_id": 7, "payment_sum": 0.1, "granted_sum": null}'),
        (3, early, "bonus_transaction", '{"user_id": 7, "payment_sum": 0.2, "granted_sum": 5}'),
        (4, early, "user_balance_change", '{"user_id": 7, "balance_change": -12.5}'),
        (5, early, "bonus_transaction", '{"user_id": "7", "payment_sum": 1}'),
        (6, early, "bonus_transaction", '{"user_id": 7, "payment_sum": 1'),
    ]
    parsed = loyalty_events(spark.createDataFrame(events, "id long, event_ts timestamp_ntz, event_type string, event_value string"))
    assert {r.id: r.reason for r in parsed.where("reason is not null").collect()} == {5: "missing_user_id", 6: "malformed_json"}
    users = spark.createDataFrame([(7, "u7"), (8, "u8")], "id long, order_user_id string")
    ranks = spark.createDataFrame([(3, "Gold")], "id long, name string")
    assert sorted(map(tuple, accounts(users, parsed, ranks).collect())) == [
        (7, "u7", 2, D("0.30"), D("5.00"), D("-12.50"), 3, "Gold"), (8, "u8", 0, D(0), D(0), D(0), None, None)]
