"""Activity before an attempt and retries after a decline, against plain Python on built rows."""

import collections
import datetime as dt
import random

import pytest
from paylens.plans.payments import decline_rate_vs_baseline
from paylens.plans.retries import payment_velocity, retry_method_switches, retry_timing
from paylens.plans.settlement import order_settlement
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA

BASE = dt.datetime(2025, 3, 14)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def storm(seed=3):
    """One customer with most orders and attempts, on a coarse clock so that spans end exactly on other attempts."""
    rnd = random.Random(seed)
    orders = [(f"o{i}", "Copo", 10.0, 1, BASE, "SP", 1 if i < 12 else i) for i in range(20)] + [("nobody", "Copo", 1.0, 1, BASE, "SP", None)]
    payments = []
    for i in range(500):
        name = f"o{rnd.randint(0, 11 if i % 5 else 22)}" if i % 3 else "o0"
        time = BASE + dt.timedelta(minutes=30 * rnd.randint(0, 200)) if i % 50 else None
        payments.append((name, rnd.choice(["PIX", "pix", None]), float(i % 40), rnd.choice([True, False, False, None]), time, (rnd.choice([False, False, True, None]), 0.5)))
    payments += payments[:60] + [("nobody", "PIX", 1.0, False, BASE, None), (None, "PIX", 1.0, False, BASE, None)]
    return orders, payments


@pytest.mark.parametrize("hot_rows", [None, 1_000_000, 20])
def test_velocity_with_a_busy_customer(spark, hot_rows):
    orders, payments = storm()
    out = payment_velocity(spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(payments, PAYMENTS_SCHEMA), hot_rows=hot_rows, buckets=8)
    buyer = {o[0]: o[6] for o in orders if o[6] is not None}
    rows = [(buyer[p[0]], *p) for p in set(payments) if p[4] is not None and p[0] in buyer]
    expected = collections.Counter()
    for customer, order, method, amount, approved, at, _ in rows:
        before = [(at - r[5], r) for r in rows if r[0] == customer and r[5] < at]
        hour = sum(gap <= HOUR for gap, _ in before)
        declined = sum(gap <= DAY and r[4] is False for gap, r in before)
        expected[customer, order, method, amount, approved, at, hour, declined, len({r[1] for gap, r in before if gap <= DAY})] += 1
    assert collections.Counter(map(tuple, out.collect())) == expected


@pytest.mark.parametrize("hot_rows", [None, 20])
def test_retries_with_ties_and_last_declines(spark, hot_rows):
    _, payments = storm(5)
    out = retry_method_switches(spark.createDataFrame(payments, PAYMENTS_SCHEMA), hot_rows=hot_rows, buckets=8)
    rows = [p for p in set(payments) if p[0] is not None and p[4] is not None]
    expected = collections.defaultdict(list)
    for order, method, _, approved, at, fraud in rows:
        if approved is not False or fraud is None or fraud[0] is not False:
            continue
        later = [r for r in rows if r[0] == order and r[4] > at]
        retries = [r for r in later if r[4] == min(x[4] for x in later)]
        for r in retries:
            expected[method, True, r[1]].append(r[3])
        if not retries:
            expected[method, False, None].append(None)
    assert {tuple(r)[:5] for r in out.collect()} == {(*k, len(v), v.count(True)) for k, v in expected.items()}
    for r in out.collect():
        decided = [x for x in expected[r.from_method, r.retried, r.to_method] if x is not None]
        assert r.approval_rate == (pytest.approx(decided.count(True) / len(decided)) if decided else None)


@pytest.mark.parametrize("hot_rows", [None, 20])
def test_approval_by_time_until_the_next_try(spark, hot_rows):
    _, payments = storm(7)
    out = retry_timing(spark.createDataFrame(payments, PAYMENTS_SCHEMA), (30, 90, 600), hot_rows=hot_rows, buckets=8)
    rows = [p for p in set(payments) if p[0] is not None and p[4] is not None]
    expected = collections.defaultdict(list)
    for order, method, _, approved, at, fraud in rows:
        later = [r for r in rows if r[0] == order and r[4] > at]
        if approved is False and fraud is not None and fraud[0] is False and later:
            then = min(r[4] for r in later)
            within = next((m for m in (30, 90, 600) if then - at <= dt.timedelta(minutes=m)), None)
            expected[method, within].append(any(r[3] for r in later if r[4] == then))
    assert {k[1] for k in expected} == {30, 90, 600, None}
    assert {tuple(r) for r in out.collect()} == {(*k, len(v), sum(v), sum(v) / len(v)) for k, v in expected.items()}


def test_baseline_skips_empty_days_and_joins_spellings(spark):
    # day, spelling, approved
    rows = [(0, "CARTÃO", False), (1, "cartao_credito", True), (1, " CARTAO ", False), (27, "CARTÃO", True), (28, "CARTAO", False), (29, "CARTAO", True), (60, "CARTAO", True), (0, None, True)]
    df = spark.createDataFrame([("o", m, float(i), a, BASE + d * DAY + HOUR, None) for i, (d, m, a) in enumerate(rows)], PAYMENTS_SCHEMA)
    got = {(r.payment_method, (r.day - BASE.date()).days): tuple(r)[2:] for r in decline_rate_vs_baseline(df.unionAll(df)).collect()}
    card = "CARTAO_CREDITO"
    assert got == {
        (card, 0): (1, 1, 1.0, 0, None),
        (card, 1): (2, 1, 0.5, 1, 1.0),
        (card, 27): (1, 0, 0.0, 3, 2 / 3),
        (card, 28): (1, 1, 1.0, 4, 0.5),
        (card, 29): (1, 0, 0.0, 4, 0.5),
        (card, 60): (1, 0, 0.0, 0, None),
        (None, 0): (1, 0, 0.0, 0, None),
    }


def test_settlement_to_the_cent_whatever_is_delivered_again(spark):
    orders = [("exact", "A", 0.1, 3, BASE, "SP", 1), ("under", "A", 0.35, 3, BASE, "SP", 1), ("over", "A", 1.0, 1, BASE, "SP", 1), ("open", "A", None, 1, BASE, "SP", 1)]
    pay = [("exact", "PIX", 0.1, True, BASE, None), ("exact", "PIX", 0.2, True, BASE, (True, 0.9)), ("exact", "PIX", 5.0, False, BASE, None),
           ("over", "PIX", 1.0, True, BASE, None), ("over", "PIX", 1.0, True, BASE + HOUR, None), ("over", "PIX", None, True, BASE, None), ("open", "PIX", 2.5, True, BASE, None)]
    for times in (1, 3):
        got = order_settlement(spark.createDataFrame(orders * times, ORDERS_SCHEMA), spark.createDataFrame(pay * times, PAYMENTS_SCHEMA)).collect()
        assert {tuple(r) for r in got} == {
            ("exact", 0.3, 2, 0.3, 0.0, "settled"), ("under", 1.05, 0, 0.0, -1.05, "underpaid"),
            ("over", 1.0, 3, 2.0, 1.0, "overpaid"), ("open", None, 1, 2.5, None, None),
        }
