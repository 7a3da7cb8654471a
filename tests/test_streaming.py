"""Streaming jobs over payment files built by the tests, stopped and restarted from checkpoints."""

import datetime as dt
import os

import pytest

from paylens.plans.report import decline_report, read_report
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA
from paylens.streaming.dedup import start_dedup_stream
from paylens.streaming.ingest import read_ingested_payments, start_payment_ingest
from paylens.streaming.report import read_totals_by_state, start_decline_report_stream, start_totals_by_state_stream
from paylens.streaming.sources import read_payment_stream
from paylens.streaming.windows import start_hourly_windows_stream, with_late_attempts
from tests.test_jobs_and_sinks import payment_line, write_gz

T = dt.datetime(2025, 3, 14, 10, 0)


def orders(spark):
    rows = [
        ("a", "p", 1.0, 1, T, "SP", 1),
        ("a", "p", 1.0, 1, T, "SP", 1),
        ("b", "p", 1.0, 1, T, None, 2),
        ("c", "p", 1.0, 1, dt.datetime(2024, 5, 1), "RJ", 3),
    ]
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def batches():
    def pay(oid, amount, approved, minutes, fraud=(False, 0.1)):
        return (oid, "PIX", amount, approved, T + dt.timedelta(minutes=minutes), fraud)

    first = [pay("a", 10.0, False, 1), pay("a", 10.0, False, 1), pay("b", 5.0, False, 2), pay("c", 7.0, False, 3)]
    second = [pay("a", 20.0, False, 300), pay("b", None, False, 301), pay("a", 1.0, True, 302), pay("z", 9.0, False, 303),
              pay("a", 10.0, False, 1), pay("b", 3.0, False, 304, None)]
    return first, second


def run_twice(spark, root, start):
    first, second = batches()
    src = f"{root}/source"
    spark.createDataFrame(first, PAYMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start(read_payment_stream(spark, src, 1)).awaitTermination()
    spark.createDataFrame(second, PAYMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    start(read_payment_stream(spark, src, 1)).awaitTermination()
    return spark.createDataFrame(first + second, PAYMENTS_SCHEMA)


def test_streaming_report_equals_batch_report(spark, tmp_dir):
    o = orders(spark)
    allp = run_twice(spark, tmp_dir, lambda s: start_decline_report_stream(s, o, f"{tmp_dir}/out", f"{tmp_dir}/ck"))
    got = sorted(map(str, read_report(spark, f"{tmp_dir}/out").collect()))
    expected = sorted(map(str, decline_report(o, allp, 2025).collect()))
    assert got == expected and len(got) == 10


def test_streaming_totals(spark, tmp_dir):
    o = orders(spark)
    run_twice(spark, tmp_dir, lambda s: start_totals_by_state_stream(s, o, f"{tmp_dir}/out", f"{tmp_dir}/ck"))
    got = {r.state: (r.pairs, r.declined_amount) for r in read_totals_by_state(spark, f"{tmp_dir}/out").collect()}
    assert got == {"SP": (8, 100.0), None: (2, 5.0)}


def test_streaming_dedup(spark, tmp_dir):
    allp = run_twice(spark, tmp_dir, lambda s: start_dedup_stream(s, f"{tmp_dir}/out", f"{tmp_dir}/ck"))
    got = sorted(map(str, spark.read.schema(PAYMENTS_SCHEMA).parquet(f"{tmp_dir}/out").collect()))
    assert got == sorted(map(str, allp.distinct().collect()))


def test_hourly_windows_close_and_drop_late_rows(spark, tmp_dir):
    start = lambda s: start_hourly_windows_stream(s, f"{tmp_dir}/out", f"{tmp_dir}/ck", max_delay="10 minutes")
    run_twice(spark, tmp_dir, start)
    # A third wave brings a row for the already closed 10:00 window: it is late and dropped.
    late = [("a", "PIX", 99.0, False, T + dt.timedelta(minutes=30), (False, 0.1))]
    spark.createDataFrame(late, PAYMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/source")
    start(read_payment_stream(spark, f"{tmp_dir}/source", 1)).awaitTermination()
    rows = [r for r in spark.read.parquet(f"{tmp_dir}/out").collect() if r.window_start == T]
    assert len(rows) == 1
    assert rows[0].attempts == 5 and rows[0].declined_amount == 42.0
    assert rows[0].window_end == T + dt.timedelta(hours=1)


def test_windows_close_as_files_really_arrive(spark, tmp_dir):
    """Closed windows and late attempts against a plain model of the watermark."""
    hour, delay = dt.timedelta(hours=1), dt.timedelta(hours=2)
    # Minutes of each message, file by file: in time, late within the delay, late beyond it, on the hour.
    files = [[1, 59, 60], [30, 61, 185], [5, 119, 180, 240], [62, 200, 241, 420], [100, 239, 300, 600], [601]]
    counted, closed, seen = {}, {}, dt.datetime.min + delay
    for minutes in files:
        times = [T + dt.timedelta(minutes=m) for m in minutes]
        for t in times:
            start = t.replace(minute=0)
            if start + hour > seen - delay:
                counted[start] = counted.get(start, 0) + 1
        seen = max(seen, *times)
        closed.update({s: n for s, n in counted.items() if s + hour <= seen - delay})
        rows = [("a", "PIX", 1.0, False, t, None) for t in times]
        spark.createDataFrame(rows, PAYMENTS_SCHEMA).write.mode("append").parquet(f"{tmp_dir}/source")
        start_hourly_windows_stream(read_payment_stream(spark, f"{tmp_dir}/source"), f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    every = [(T + dt.timedelta(minutes=m)).replace(minute=0) for minutes in files for m in minutes]
    out = with_late_attempts(spark.read.parquet(f"{tmp_dir}/out"), spark.read.parquet(f"{tmp_dir}/source")).collect()
    assert {r.window_start: (r.attempts, r.late) for r in out} == {s: (n, every.count(s) - n) for s, n in closed.items()}
    assert sum(r.late for r in out) >= 3


def test_hourly_windows_keep_their_state_in_few_partitions(spark, tmp_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        run_twice(spark, tmp_dir, lambda s: start_hourly_windows_stream(s, f"{tmp_dir}/out", f"{tmp_dir}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(name.isdigit() for name in os.listdir(f"{tmp_dir}/ck/state/0")) == 8


def test_landing_ingest_exactly_once(spark, tmp_dir):
    # Made-up landing files for the test.
    write_gz(f"{tmp_dir}/landing/pagamentos/part-0.json.gz", [payment_line("a", "PIX", 1.0, False), "{broken"])
    ingest = lambda: start_payment_ingest(
        spark, f"{tmp_dir}/landing/pagamentos", f"{tmp_dir}/typed", f"{tmp_dir}/quarantine", f"{tmp_dir}/ck", max_files_per_trigger=1
    ).awaitTermination()
    ingest()
    write_gz(f"{tmp_dir}/landing/pagamentos/part-1.json.gz", [payment_line("b", "BOLETO", 2.0, True), ""])
    ingest()
    ingest()
    typed = read_ingested_payments(spark, f"{tmp_dir}/typed").collect()
    assert sorted((r.source_file, r.line_no, r.order_id) for r in typed) == [
        ("pagamentos/part-0.json.gz", 1, "a"),
        ("pagamentos/part-1.json.gz", 1, "b"),
    ]
    q = spark.read.parquet(f"{tmp_dir}/quarantine").collect()
    assert [(r.source_file, r.line_no, r.line) for r in q] == [("pagamentos/part-0.json.gz", 2, "{broken")]


def test_landing_ingest_takes_small_files_together(spark, tmp_dir):
    # Made-up landing files for the test.
    for i in range(12):
        write_gz(f"{tmp_dir}/landing/pagamentos/part-{i:02}.json.gz", ["", payment_line(f"a{i}", "PIX", 1.0, False), "{broken"])
    start_payment_ingest(
        spark, f"{tmp_dir}/landing/pagamentos", f"{tmp_dir}/typed", f"{tmp_dir}/quarantine", f"{tmp_dir}/ck", max_bytes_per_trigger=1 << 20
    ).awaitTermination()
    assert [f for f in os.listdir(f"{tmp_dir}/typed") if f.startswith("batch_id=")] == ["batch_id=0"]
    typed = read_ingested_payments(spark, f"{tmp_dir}/typed").collect()
    assert sorted((r.source_file, r.line_no, r.order_id) for r in typed) == [(f"pagamentos/part-{i:02}.json.gz", 2, f"a{i}") for i in range(12)]
    assert {r.line_no for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect()} == {3}


def forget_last_commit(checkpoint):
    """As after a crash between writing a batch and committing it."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


@pytest.mark.parametrize("start, read, rows", [(start_decline_report_stream, read_report, 5), (start_totals_by_state_stream, read_totals_by_state, 2)])
def test_replayed_batch_counts_once(spark, tmp_dir, start, read, rows):
    o = orders(spark)
    src = f"{tmp_dir}/source"
    spark.createDataFrame(batches()[0], PAYMENTS_SCHEMA).coalesce(1).write.parquet(src)
    run = lambda: start(read_payment_stream(spark, src, 1), o, f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    run()
    before = sorted(map(str, read(spark, f"{tmp_dir}/out").collect()))
    forget_last_commit(f"{tmp_dir}/ck")
    run()
    assert sorted(map(str, read(spark, f"{tmp_dir}/out").collect())) == before
    assert len(before) == rows
