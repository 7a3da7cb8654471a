"""The report's row operators on small hand-built tables, including odd rows."""

import contextlib
import datetime as dt
import io

import pytest

from paylens.operators.pairs import (
    JOINED_COLUMNS,
    attach_payments,
    created_in,
    in_report_order,
    legitimate_declines,
    without_flags,
)
from paylens.plans.quality import amount_mismatch
from paylens.plans.report import decline_report, stage_row_counts
from paylens.plans.revenue import method_rank_within_state, top_products_lost_revenue
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA, REPORT_COLUMNS

T0 = dt.time(17, 5)


def ts(d: str, t: dt.time = T0) -> dt.datetime:
    return dt.datetime.combine(dt.date.fromisoformat(d), t)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def payments_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def order(oid, created, state="SP", product="Chaleira", price=64.25, qty=1, customer=1):
    return (oid, product, price, qty, created, state, customer)


def payment(oid, method="PIX", amount=64.25, approved=False, processed=None, fraud=(False, 0.17)):
    return (oid, method, amount, approved, processed or ts("2025-10-03"), fraud)


def joined_df(spark, rows):
    schema = "order_id string, state string, payment_method string, amount double, created_at timestamp_ntz, approved boolean, is_fraud boolean"
    return spark.createDataFrame(rows, schema)


def test_join_multiplies_repeats_and_drops_the_rest(spark):
    o = orders_df(
        spark,
        [order("twice", ts("2025-03-02"), "CE"), order("twice", ts("2025-03-02"), "PA"), order("unpaid", ts("2025-04-11")), order(None, ts("2025-04-12"))],
    )
    p = payments_df(spark, [payment("twice", "PIX", 7.25), payment("twice", "BOLETO", 8.0, True, fraud=None), payment("stray"), payment(None)])
    j = attach_payments(o, p)
    assert j.columns == JOINED_COLUMNS
    got = {(r.order_id, r.state, r.payment_method, r.amount, r.approved, r.is_fraud) for r in j.collect()}
    assert got == {("twice", s, *rest) for s in ("CE", "PA") for rest in (("PIX", 7.25, False, False), ("BOLETO", 8.0, True, None))}


# Every combination of the two flags, one row each, over three New Year's Eves and days.
FLAGS = [(a, f) for a in (False, True, None) for f in (False, True, None)]
FLAGGED = [
    (f"{a}-{f}", "TO", "PIX", float(i), dt.datetime(2024 + i // 4, 12, 31, 23, 59, 59) + dt.timedelta(seconds=i % 2), a, f)
    for i, (a, f) in enumerate(FLAGS)
]


def test_decline_filter_keeps_only_false_false(spark):
    assert [r.order_id for r in joined_df(spark, FLAGGED).transform(legitimate_declines).collect()] == ["False-False"]


def test_drop_flags_keeps_report_columns_in_order(spark):
    out = joined_df(spark, FLAGGED).transform(without_flags)
    assert out.columns == REPORT_COLUMNS
    assert out.count() == len(FLAGS)


def test_year_filter_at_the_turn_of_the_year(spark):
    out = joined_df(spark, FLAGGED).transform(created_in(2025)).collect()
    # Rows 1 and 3 fall on midnight after 2024, rows 4 and 6 on the last second of 2025.
    assert sorted(r.amount for r in out) == [1.0, 3.0, 4.0, 6.0]


def test_sort_by_time_within_equal_state_and_method(spark):
    rows = [(f"d{day}", "AC", "PIX", 1.0, ts(f"2025-05-{day}"), False, False) for day in (19, 11, 30, 12)]
    assert [r.order_id for r in joined_df(spark, rows).transform(in_report_order).collect()] == ["d11", "d12", "d19", "d30"]


def test_equal_decimal_totals_rank_alike(spark):
    """0.1 + 0.2 and 0.3 are equal amounts, though not as binary fractions."""
    o = orders_df(spark, [order("k", ts("2025-02-03"), "AM", "Rede"), order("m", ts("2025-02-04"), "AM", "Bule")])
    p = payments_df(spark, [payment("k", "PIX", 0.1), payment("k", "PIX", 0.2), payment("m", "BOLETO", 0.3)])
    assert {r["rank"] for r in method_rank_within_state(o, p).collect()} == {1}
    assert [r["product"] for r in top_products_lost_revenue(o, p).orderBy("rank").collect()] == ["Bule", "Rede"]


def test_mismatches_of_an_order_with_many_equal_amounts(spark):
    o = orders_df(spark, [order("hot", ts("2025-02-03"), price=2.0, qty=3)] * 20)
    p = payments_df(spark, [payment("hot", amount=5.0)] * 300 + [payment("hot", amount=6.0)] * 5)
    assert amount_mismatch(o, p).groupBy("expected", "amount", "diff").count().collect() == [(6.0, 5.0, -1.0, 6000)]


def test_sort_second_key_and_nulls_first(spark):
    rows = [
        ("x1", "SP", "PIX", 1.0, ts("2025-01-01"), False, False),
        ("x2", "SP", "BOLETO", 1.0, ts("2025-02-01"), False, False),
        ("x3", None, "PIX", 1.0, ts("2025-03-01"), False, False),
        ("x4", "SP", None, 1.0, ts("2025-03-01"), False, False),
        ("x5", "SP", "CARTAO_CREDITO", 1.0, ts("2025-03-01"), False, False),
        ("x6", "SP", "CARTÃO", 1.0, ts("2025-03-01"), False, False),
        ("x7", "SP", "boleto", 1.0, ts("2025-03-01"), False, False),
    ]
    out = [r.order_id for r in joined_df(spark, rows).transform(in_report_order).collect()]
    # Null state first; then methods by binary comparison with null first.
    assert out == ["x3", "x4", "x2", "x5", "x6", "x1", "x7"]


# Edge cases, one order from mid-2025 with one declined, non-fraud payment unless stated.
MID = ts("2025-06-15")


@pytest.mark.parametrize(
    "orders,payments,expected",
    [
        ([order("o", MID)], [payment("o", approved=None)], 0),
        ([order("o", MID)], [payment("o", fraud=(None, 0.5))], 0),
        ([order("o", MID)], [payment("o", fraud=None)], 0),
        ([order(None, MID)], [payment(None)], 0),
        ([order("o", MID)], [payment("o"), payment("o")], 2),
        ([order("o", MID), order("o", MID)], [payment("o"), payment("o")], 4),
        ([order("o", MID)], [payment("o"), payment("o", approved=True, processed=ts("2025-06-27"))], 1),
        ([order("o", ts("2025-01-01", dt.time(0)))], [payment("o")], 1),
        ([order("o", dt.datetime(2025, 12, 31, 23, 59, 59, 999999))], [payment("o")], 1),
        ([order("o", dt.datetime(2024, 12, 31, 23, 59, 59, 999999))], [payment("o")], 0),
        ([order("o", ts("2026-01-01", dt.time(0)))], [payment("o")], 0),
        ([order("o", None)], [payment("o")], 0),
        ([order("o", MID)], [payment("o", processed=ts("2026-02-01"))], 1),
        ([order("o", ts("2024-06-01"))], [payment("o", processed=ts("2025-02-01"))], 0),
        ([order("o", MID)], [payment("o", fraud=(False, 0.99))], 1),
        ([order("o", MID)], [payment("O")], 0),
        ([order("o", MID)], [payment(" o")], 0),
    ],
    ids=[
        "null-approval", "null-flag", "null-struct", "null-ids", "two-declines", "two-orders-two-declines",
        "decline-then-approval", "first-instant", "last-instant", "before-year", "after-year", "null-time",
        "processed-next-year", "created-year-before", "high-score-not-fraud", "case-differs", "space-differs",
    ],
)
def test_edge_rows(spark, orders, payments, expected):
    o, p = orders_df(spark, orders), payments_df(spark, payments)
    assert decline_report(o, p, 2025).count() == expected
    counts = {r.stage: r.rows for r in stage_row_counts(o, p, 2025).collect()}
    assert counts["year_filtered"] == expected
    assert counts["joined"] >= counts["declined"] == counts["flags_dropped"] >= counts["year_filtered"]


def test_null_state_sorted_first_and_boleto_before_pix(spark):
    o = orders_df(spark, [order("n", MID, state=None), order("b", ts("2025-07-01")), order("p", ts("2025-06-01"))])
    p = payments_df(spark, [payment("n"), payment("b", method="BOLETO"), payment("p", method="PIX")])
    out = decline_report(o, p, 2025).collect()
    assert [r.order_id for r in out] == ["n", "b", "p"]
    assert list(out[0].asDict()) == REPORT_COLUMNS


def test_report_values_unchanged(spark):
    o = orders_df(spark, [order("o", MID, state=" sp ")])
    p = payments_df(spark, [payment("o", method=" pix", amount=473274.17)])
    r = decline_report(o, p, 2025).first()
    assert (r.state, r.payment_method, r.amount, r.created_at) == (" sp ", " pix", 473274.17, MID)


def test_year_bounds_reach_the_scan(spark, small):
    from paylens.plans.report import decline_report_at

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        decline_report_at(spark, small).explain(mode="formatted")
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in plan
    assert "LessThan(created_at,2026-01-01T00:00)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    physical = plan.split("\n\n")[0]
    assert physical.count("Scan parquet") == 2
    assert physical.count("Join") == 1


def test_empty_inputs_give_empty_report(spark):
    o = orders_df(spark, [])
    p = payments_df(spark, [])
    assert decline_report(o, p).count() == 0
    assert {r.stage: r.rows for r in stage_row_counts(o, p).collect()} == {
        "joined": 0, "declined": 0, "flags_dropped": 0, "year_filtered": 0
    }


def test_time_differences_ignore_the_session_time_zone(spark):
    from paylens.functions.predicates import seconds_between, wall_clock_micros

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # A daylight-saving change happens between these wall-clock times in that zone.
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 30, 2, 30), dt.datetime(2025, 3, 30, 3, 15))], "a timestamp_ntz, b timestamp_ntz"
        )
        r = df.select(seconds_between("b", "a").alias("s"), wall_clock_micros("a").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.s == 2700.0
    assert r.m == int((dt.datetime(2025, 3, 30, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
