"""Queries without a single fixed answer, checked by their laws or against brute force."""

import collections
import math

import duckdb
import pytest

from paylens.plans import orders, payments, quality, sketches
from paylens.sources.tables import read_orders, read_payments


def table(folder, name):
    return duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'").fetchall()


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_latest_payment_per_order(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = [r for r in table(folder, "payment_attempts") if r[0] is not None and r[4] is not None]
    rank = {True: 2, False: 1, None: 0}
    best = {}
    for r in rows:
        key = (r[4], rank[r[3]])
        if r[0] not in best or key > best[r[0]]:
            best[r[0]] = key
    got = orders.latest_payment_per_order_at(spark, folder).collect()
    assert {r.order_id for r in got} == set(best)
    for r in got:
        assert (r.processed_at, rank[r.approved]) == best[r.order_id]


@pytest.mark.parametrize("hot_rows", [None, 1_000_000, 50])
def test_payment_attempt_numbers(spark, small, hot_rows):
    df = orders.payment_attempt_numbers(read_payments(spark, small), hot_rows=hot_rows, buckets=8)
    rows = df.collect()
    assert len(rows) == read_payments(spark, small).where("order_id IS NOT NULL").count()
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r.order_id].append(r)
    for rs in by_id.values():
        rs.sort(key=lambda r: r.attempt_no)
        assert [r.attempt_no for r in rs] == list(range(1, len(rs) + 1))
        assert {r.attempts for r in rs} == {len(rs)}
        known = [r.processed_at for r in rs if r.processed_at is not None]
        assert known == sorted(known)
        assert all(r.processed_at is None for r in rs[len(known):])


def test_payment_method_variants(spark, odd):
    got = {r.raw_method: (r.canonical, r.rows) for r in payments.payment_method_variants_at(spark, odd).collect()}
    counts = collections.Counter(r[1] for r in table(odd, "payment_attempts") if r[1] is not None)
    assert {k: v[1] for k, v in got.items()} == dict(counts)
    for raw, (canon, _) in got.items():
        assert canon == canon.strip().upper()
        assert canon in {"PIX", "CARTAO_CREDITO", "BOLETO"} or "CART" not in canon
    if "CARTÃO" in got:
        assert got["CARTÃO"][0] == "CARTAO_CREDITO"


def test_order_current_version(spark, odd):
    got = quality.order_current_version_at(spark, odd).collect()
    rows = [r for r in table(odd, "purchase_orders") if r[0] is not None]
    per_id = collections.defaultdict(list)
    for r in rows:
        per_id[r[0]].append(r)
    assert {r.order_id for r in got} == set(per_id)
    for r in got:
        versions = per_id[r.order_id]
        assert tuple(r)[:7] in set(versions)
        assert r.copies == len(versions) and r.versions == len(set(versions))
        latest = max((v[4] for v in versions if v[4] is not None), default=None)
        assert r.created_at == latest


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_sketches_within_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duckdb.connect()
    for t in ("purchase_orders", "payment_attempts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    pairs = """FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
               WHERE p.approved = false AND p.fraud_check.is_fraud = false AND year(o.created_at) = 2025"""
    exact = dict(con.execute(f"SELECT o.state, count(DISTINCT o.customer_id) {pairs} GROUP BY 1").fetchall())
    approx = {r.state: r.approx_customers for r in sketches.approx_distinct_declining_customers_at(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    amounts = collections.defaultdict(list)
    for m, a in con.execute(f"SELECT p.payment_method, p.amount {pairs} AND p.amount IS NOT NULL").fetchall():
        amounts[m].append(a)
    for r in sketches.approx_declined_amount_quantiles_at(spark, folder).collect():
        vals = sorted(amounts[r.payment_method])
        n = len(vals)
        assert r.pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            assert any(abs(i + 1 - target) <= 0.01 * n for i, x in enumerate(vals) if x == v)
    counts = dict(con.execute("SELECT order_id, count(*) FROM payment_attempts WHERE order_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    heavy = {r.order_id: r.approx_attempts for r in sketches.approx_heavy_orders_at(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in heavy.items())


def test_decline_streaks_with_split_customers(spark, small):
    from paylens.plans.customers import CUSTOMER_DECLINE_STREAKS_SQL, customer_decline_streaks
    from tests.oracle import assert_matches_sql

    df = customer_decline_streaks(read_orders(spark, small), read_payments(spark, small), hot_rows=5, buckets=4)
    assert_matches_sql(df, CUSTOMER_DECLINE_STREAKS_SQL, small)
