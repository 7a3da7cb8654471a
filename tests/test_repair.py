"""Payments matched to probable orders, and customers who come back, against plain Python on built rows."""

import collections
import datetime as dt
import random

import pytest

from paylens.plans.customers import return_after_first_order
from paylens.plans.repair import orphan_payment_repair
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA

BASE = dt.datetime(2025, 5, 2)
DAY = dt.timedelta(days=1)


def frames(spark, orders, payments, times=1):
    return spark.createDataFrame(orders * times, ORDERS_SCHEMA), spark.createDataFrame(payments * times, PAYMENTS_SCHEMA)


@pytest.mark.parametrize("hot_rows,times", [(None, 1), (20, 1), (20, 3)])
def test_repair_with_one_price_for_most_orders(spark, hot_rows, times):
    """Times lie on a coarse grid, so many orders tie and many windows end exactly on an order."""
    r = random.Random(8)
    def when(share):
        return BASE + DAY / 4 * r.randint(0, 60) if r.random() < share else None

    orders = [(f"O{i}", "Copo", r.choice([2.5, 2.5, 2.5, 0.35, None]), r.choice([2, 2, 3]), when(0.9), "SP", 1) for i in range(150)]
    orders += [("o7", "Copo", 9.0, 1, BASE, "SP", 1), ("dated", "Copo", 9.0, 1, BASE, "SP", 1), ("Dated", "Copo", 9.0, 1, None, "SP", 1)]
    ids = [None, None, None, "gone", "o1", "o2", "O3", "DATED", "O7"]
    payments = [(r.choice(ids), "PIX", r.choice([5.0, 5.0, 7.5, 1.05, None]), i % 2 == 0, when(0.9), (False, i / 300)) for i in range(300)]

    expected = collections.Counter()
    for p in payments:
        if p[0] in {o[0] for o in orders}:
            continue
        by, found = "id", [o for o in orders if p[0] and o[0].lower() == p[0].lower()]
        if not found and None not in (p[2], p[4]):
            worth = [o for o in orders if None not in (o[2], o[4]) and round(o[2] * o[3] + 1e-9, 2) == p[2]]
            by, found = "value", [o for o in worth if p[4] - 3 * DAY <= o[4] <= p[4]]
        newest = max((o[4] or dt.datetime.min for o in found), default=None)
        order = min((o[0] for o in found if (o[4] or dt.datetime.min) == newest), default=None)
        expected[*p[:5], by if found else None, len(found), order] += 1
    got = orphan_payment_repair(*frames(spark, orders, payments, times), hot_rows=hot_rows, buckets=8)
    assert collections.Counter(map(tuple, got.collect())) == expected
    assert {k[5] for k in expected} == {"id", "value", None}


def test_repair_of_empty_tables(spark):
    payment = ("a", "PIX", 5.0, True, BASE, None)
    assert orphan_payment_repair(*frames(spark, [], [])).count() == 0
    assert [tuple(r) for r in orphan_payment_repair(*frames(spark, [], [payment])).collect()] == [(*payment[:5], None, 0, None)]


def test_return_counts_the_last_day_and_needs_a_later_order(spark):
    def order(name, customer, day):
        return name, "Copo", 1.0, 1, None if day is None else BASE + day * DAY, "SP", customer

    orders = [
        order("a1", 1, 0), order("a2", 1, 10),  # back on the last day
        order("b1", 2, 0), order("b2", 2, 10.5),  # too late
        order("c2", 3, 1), order("c1", 3, 1),  # two at once are no return
        order("d1", 4, 5), order("d2", 4, 6), order("d0", 4, None),
        order("e1", 5, 10),  # watched for exactly ten days
        order("f1", 6, 10.5), order("f2", 6, 20),  # not watched long enough
        order("g1", None, 0),
    ]
    pay = [("a1", True, False), ("b1", True, None), ("b1", False, True), ("c1", False, False), ("c2", True, False), ("d1", False, False), ("d1", True, None)]
    payments = [(o, "PIX", 1.0, approved, BASE, None if fraud is None else (fraud, 0.5)) for o, approved, fraud in pay]
    for times in (1, 2):
        got = return_after_first_order(*frames(spark, orders, payments, times), days=10).collect()
        assert {tuple(r) for r in got} == {("paid", 2, 1, 0.5), ("lost", 1, 0, 0.0), ("recovered", 1, 1, 1.0), ("other", 1, 0, 0.0)}
    assert return_after_first_order(*frames(spark, [], [])).count() == 0
