"""Property checks on generated small tables with nulls, repeats and case variants of ids."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylens.plans.report import decline_report, stage_row_counts
from paylens.plans.revenue import lost_revenue_by_state_method
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA

IDS = st.sampled_from(["a", "A", "b", " b", None])
STATES = st.sampled_from(["SP", "sp", "RJ", "", None])
METHODS = st.sampled_from(["PIX", "BOLETO", "CARTÃO", None])
TIMES = st.sampled_from(
    [dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1, 12), dt.datetime(2026, 1, 1), None]
)
FLAGS = st.sampled_from([True, False, None])
AMOUNTS = st.sampled_from([1.5, 10.0, None])

ORDER = st.tuples(IDS, st.just("p"), st.just(1.0), st.just(1), TIMES, STATES, st.just(1))
FRAUD = st.one_of(st.none(), st.tuples(FLAGS, st.just(0.5)))
PAYMENT = st.tuples(IDS, METHODS, AMOUNTS, FLAGS, st.just(dt.datetime(2025, 3, 1)), FRAUD)


def brute_report(orders, payments, year=2025):
    out = []
    for o in orders:
        for p in payments:
            if o[0] is None or o[0] != p[0]:
                continue
            fraud = None if p[5] is None else p[5][0]
            if p[3] is False and fraud is False and o[4] is not None and o[4].year == year:
                out.append((o[0], o[5], p[1], p[2], o[4]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ORDER, max_size=6), st.lists(PAYMENT, max_size=8))
def test_report_and_totals_match_brute_force(spark, orders, payments):
    o = spark.createDataFrame(orders, ORDERS_SCHEMA)
    p = spark.createDataFrame(payments, PAYMENTS_SCHEMA)
    expected = brute_report(orders, payments)
    got = [tuple(r) for r in decline_report(o, p, 2025).collect()]
    assert collections.Counter(got) == collections.Counter(expected)
    counts = {r.stage: r.rows for r in stage_row_counts(o, p, 2025).collect()}
    assert counts["year_filtered"] == len(expected)
    totals = {(r.state, r.payment_method): (r.pairs, r.declined_amount) for r in lost_revenue_by_state_method(o, p, 2025).collect()}
    groups = collections.defaultdict(list)
    for row in expected:
        groups[(row[1], row[2])].append(row[3])
    assert set(totals) == set(groups)
    for key, amounts in groups.items():
        known = [a for a in amounts if a is not None]
        assert totals[key][0] == len(amounts)
        assert totals[key][1] == (sum(known) if known else None)


KEYS = st.sampled_from(["k1", "k2", None])
SECONDS = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
