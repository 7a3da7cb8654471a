"""Parquet sinks and the configured batch jobs over gzip landing files built by the tests."""

import dataclasses
import datetime as dt
import gzip
import json
import os
import subprocess
import sys

import pytest

from paylens.plans.jobs import (
    JobSettings,
    MalformedInputError,
    run_decline_report_job,
    run_decline_report_job_with_quarantine,
)
from paylens.plans.ledger import run_payment_ledger_job
from paylens.plans.lost_orders import lost_orders, refresh_lost_orders
from paylens.plans.report import decline_report, read_report
from paylens.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA, REPORT_SCHEMA
from paylens.sinks import latest_version, next_version, write_report
from paylens.sources.landing import read_landing_lines
from paylens.sources.stored import decline_report_stored, store_by_order

HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"


def write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


def payment_line(oid, method, amount, status, fraud=False, when="2025-01-10T10:00:00.123456"):
    return json.dumps(
        {
            "id_pedido": oid,
            "forma_pagamento": method,
            "valor_pagamento": amount,
            "status": status,
            "data_processamento": when,
            "avaliacao_fraude": {"fraude": fraud, "score": 0.3},
        },
        ensure_ascii=False,
    )


def landing(root, *, bad_payment=False, bad_header=False):
    # Made-up landing files for the test. "net" is declined twice and then paid, "jar" is
    # declined once; "old" is of another year, "odd" is held as fraud, "nix" has no order.
    write_gz(
        f"{root}/pedidos/part-0.csv.gz",
        [
            HEADER,
            "net;Rede de dormir;89.90;1;2025-08-14T21:07:33;PB;41",
            "jar;Moringa;17.35;4;2025-11-02T06:40:00;AL;58",
            "old;Pilão;23.00;1;2023-08-14T12:00:00;PB;41",
        ],
    )
    swapped = "id_pedido;uf;valor_unitario;quantidade;data_criacao;produto;id_cliente" if bad_header else HEADER
    write_gz(f"{root}/pedidos/part-1.csv.gz", [swapped, "odd;Lampião;61.20;1;2025-09-09T09:09:09;SE;77"])
    write_gz(f"{root}/pedidos/part-2.csv.gz", [HEADER])
    lines = [
        payment_line("net", "PIX", 89.9, False),
        payment_line("net", "BOLETO", 89.9, False),
        payment_line("net", "BOLETO", 89.9, True),
        payment_line("jar", "CARTAO_CREDITO", 69.4, False),
        payment_line("old", "PIX", 23.0, False),
        payment_line("odd", "PIX", 61.2, False, fraud=True),
        payment_line("nix", "PIX", 3.5, False),
    ]
    if bad_payment:
        lines.append('{"id_pedido": "odd", "status": "false"}')
    write_gz(f"{root}/pagamentos/part-0.json.gz", lines)
    return JobSettings(
        orders_path=f"{root}/pedidos",
        payments_path=f"{root}/pagamentos",
        output_path=f"{root}/output",
        quarantine_path=f"{root}/quarantine",
        counts_path=f"{root}/counts",
    )


def test_job_writes_sorted_report(spark, tmp_dir):
    s = landing(tmp_dir)
    result = run_decline_report_job(spark, s)
    rows = read_report(spark, s.output_path).collect()
    assert [(r.order_id, r.state, r.payment_method, r.amount) for r in rows] == [
        ("jar", "AL", "CARTAO_CREDITO", 69.4),
        ("net", "PB", "BOLETO", 89.9),
        ("net", "PB", "PIX", 89.9),
    ]
    assert rows[0].created_at == dt.datetime(2025, 11, 2, 6, 40)
    assert result["stages"] == {"joined": 6, "declined": 4, "flags_dropped": 4, "year_filtered": 3}
    assert {c["source"]: c["parsed"] for c in result["sources"]} == {"orders": 4, "payments": 7}
    # The written files are Snappy Parquet.
    names = [n for n in os.listdir(s.output_path) if n.endswith(".parquet")]
    assert names and all(".snappy." in n for n in names)
    # Rerunning on the same files gives the same rows.
    run_decline_report_job(spark, s)
    assert read_report(spark, s.output_path).collect() == rows


def test_job_output_names_and_folders(spark, tmp_dir):
    s = dataclasses.replace(landing(tmp_dir), source_names=True)
    run_decline_report_job(spark, s)
    out = spark.read.parquet(s.output_path)
    assert out.columns == ["id_pedido", "uf", "forma_pagamento", "valor_pagamento", "data_criacao"]
    assert [tuple(r)[:4] for r in out.collect()] == [
        ("jar", "AL", "CARTAO_CREDITO", 69.4), ("net", "PB", "BOLETO", 89.9), ("net", "PB", "PIX", 89.9)
    ]
    run_decline_report_job(spark, dataclasses.replace(s, source_names=False, partition_by=("state",)))
    assert sorted(d for d in os.listdir(s.output_path) if "=" in d) == ["state=AL", "state=PB"]


def test_job_fails_fast_and_keeps_previous_output(spark, tmp_dir):
    s = landing(tmp_dir, bad_payment=True)
    spark.createDataFrame([("old", "SP", "PIX", 1.0, None)], REPORT_SCHEMA).write.parquet(s.output_path)
    with pytest.raises(MalformedInputError):
        run_decline_report_job(spark, s)
    assert [r.order_id for r in read_report(spark, s.output_path).collect()] == ["old"]


def test_settings_file_and_exit_codes(spark, tmp_dir):
    ok = landing(f"{tmp_dir}/ok")
    bad = landing(f"{tmp_dir}/bad", bad_payment=True)
    for name, s in (("ok", ok), ("bad", bad)):
        cfg = {
            "paths": {"pedidos": s.orders_path, "pagamentos": s.payments_path, "output": s.output_path},
            "file_options": {"pedidos_csv": {"header": True, "sep": ";"}},
            "year": 2025,
        }
        with open(f"{tmp_dir}/{name}.json", "w") as fh:
            json.dump(cfg, fh)
    assert JobSettings.from_file(f"{tmp_dir}/ok.json") == JobSettings(ok.orders_path, ok.payments_path, ok.output_path)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    for name, code in (("bad", 1), ("ok", 0)):
        done = subprocess.run(
            [sys.executable, "-m", "paylens.plans.jobs", f"{tmp_dir}/{name}.json"],
            env=env, capture_output=True, timeout=600,
        )
        assert done.returncode == code, done.stderr[-2000:]
    assert read_report(spark, ok.output_path).count() == 3


def test_quarantine_job(spark, tmp_dir):
    s = landing(tmp_dir, bad_payment=True, bad_header=True)
    result = run_decline_report_job_with_quarantine(spark, s)
    rows = read_report(spark, s.output_path).collect()
    assert [r.order_id for r in rows] == ["jar", "net", "net"]
    q = spark.read.parquet(s.quarantine_path).collect()
    assert sorted((r.source_file, r.line_no, r.reason) for r in q) == [
        ("pagamentos/part-0.json.gz", 8, "bad_field_type"),
        ("pedidos/part-1.csv.gz", 1, "unexpected_header"),
        ("pedidos/part-1.csv.gz", 2, "unexpected_header"),
    ]
    counts = {r.source: (r.lines_read, r.parsed, r.quarantined) for r in spark.read.parquet(s.counts_path).collect()}
    assert counts == {"orders": (7, 3, 2), "payments": (8, 7, 1)}
    assert result["stages"]["year_filtered"] == 3


def test_empty_sources_give_empty_report(spark, tmp_dir):
    write_gz(f"{tmp_dir}/pedidos/part-0.csv.gz", [HEADER])
    write_gz(f"{tmp_dir}/pagamentos/part-0.json.gz", [])
    s = JobSettings(f"{tmp_dir}/pedidos", f"{tmp_dir}/pagamentos", f"{tmp_dir}/output")
    run_decline_report_job(spark, s)
    assert read_report(spark, s.output_path).count() == 0


def test_partitioned_write_replaces_stale_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/by_state"
    first = spark.createDataFrame(
        [("o1", "RJ", "PIX", 1.0, dt.datetime(2025, 1, 1)), ("o2", "XX", "PIX", 2.0, dt.datetime(2025, 1, 2))], REPORT_SCHEMA
    )
    write_report(first, path, partition_by=["state"])
    second = spark.createDataFrame(
        [
            ("o3", "SP", "PIX", 3.0, dt.datetime(2025, 1, 3)),
            ("o4", "sp", "BOLETO", 4.0, dt.datetime(2025, 1, 4)),
            ("o5", " SP ", "PIX", 5.0, dt.datetime(2025, 1, 5)),
            ("o6", None, "PIX", 6.0, dt.datetime(2025, 1, 6)),
            ("o7", "", "PIX", 7.0, dt.datetime(2025, 1, 7)),
            ("o8", "SP", "BOLETO", 8.0, dt.datetime(2025, 1, 8)),
        ],
        REPORT_SCHEMA,
    )
    write_report(second, path, partition_by=["state"], sort_within=["payment_method", "created_at"])
    back = read_report(spark, path)
    assert back.columns == [f.name for f in REPORT_SCHEMA.fields]
    got = sorted((r.order_id, r.state) for r in back.collect())
    assert got == [("o3", "SP"), ("o4", "sp"), ("o5", " SP "), ("o6", None), ("o7", None), ("o8", "SP")]
    assert not any(d.startswith("state=RJ") or d.startswith("state=XX") for d in os.listdir(path))
    sp = [r.order_id for r in spark.read.parquet(f"{path}/state=SP").collect()]
    assert sp == ["o8", "o3"]


def test_source_names_on_write(spark, tmp_dir):
    df = spark.createDataFrame([("o1", "SP", "PIX", 1.0, dt.datetime(2025, 1, 1))], REPORT_SCHEMA)
    write_report(df, f"{tmp_dir}/pt", source_names=True)
    assert spark.read.parquet(f"{tmp_dir}/pt").columns == ["id_pedido", "uf", "forma_pagamento", "valor_pagamento", "data_criacao"]


def test_null_and_empty_states_share_one_sorted_folder(spark, tmp_dir):
    from paylens.plans.report import decline_report_partitioned

    day = dt.datetime(2025, 7, 1)
    orders = [(f"{s}{m}", "Bule", 1.0, 1, day, s, 1) for s in (None, "") for m in "ABC"]
    payments = [(o[0], o[0][-1], 1.0, False, day, (False, 0.1)) for o in orders]
    decline_report_partitioned(
        spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(payments, PAYMENTS_SCHEMA), f"{tmp_dir}/out"
    )
    assert [d for d in os.listdir(f"{tmp_dir}/out") if "=" in d] == ["state=__HIVE_DEFAULT_PARTITION__"]
    for name in os.listdir(f"{tmp_dir}/out/state=__HIVE_DEFAULT_PARTITION__"):
        if name.endswith(".parquet"):
            rows = spark.read.parquet(f"{tmp_dir}/out/state=__HIVE_DEFAULT_PARTITION__/{name}").collect()
            assert [r.payment_method for r in rows] == sorted(r.payment_method for r in rows)


def test_partitioned_report_files_are_sorted(spark, small, tmp_dir):
    import glob

    import pyarrow.parquet as pq

    from paylens.plans.report import decline_report_partitioned_at

    path = f"{tmp_dir}/by_state"
    assert decline_report_partitioned_at(spark, small, path).count() > 0
    files = glob.glob(f"{path}/state=*/*.parquet")
    assert files
    for f in files:
        rows = pq.ParquetFile(f).read().to_pylist()
        keys = [((r["payment_method"] is not None, r["payment_method"] or ""), r["created_at"]) for r in rows]
        assert keys == sorted(keys), f


def test_a_write_that_fails_leaves_the_old_version_readable(spark, tmp_dir):
    path = f"{tmp_dir}/report"
    assert latest_version(spark, path) is None
    s = dataclasses.replace(landing(tmp_dir), output_path=path, versions=True)
    run_decline_report_job(spark, s)
    first = latest_version(spark, path)
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "if(id < 99, id, raise_error('lost')) AS value")
    with pytest.raises(Exception, match="lost"):
        write_report(rows, next_version(spark, path))
    assert latest_version(spark, path) == first and read_report(spark, first).count() == 3
    run_decline_report_job(spark, s)
    assert latest_version(spark, path) > first and read_report(spark, first).count() == 3


def test_ledger_in_local_time_whatever_the_order_of_lines(spark, tmp_dir):
    # Made-up payment messages for the test; the first three are one instant, and the first is sent twice.
    times = ["2025-07-01T12:00:00Z", "2025-07-01T09:00:00-03:00", "2025-07-01T09:00:00", "2025-07-01T01:30:00+0530", None]
    lines = [payment_line(f"p{i}", "PIX", 1.0, i % 2 == 0, when=t) for i, t in enumerate(times)] + ["", "{broken"]
    orders = ["p0;Bule;1.00;1;2025-06-01T10:00:00;SP;7", "p0;Bule;1.00;2;2025-06-02T10:00:00;RJ;8"]
    written = []
    for run, session_zone in enumerate(["UTC", "Asia/Tokyo"]):
        root = f"{tmp_dir}/{run}"
        write_gz(f"{root}/pedidos/a.csv.gz", [HEADER, *orders[:: 1 - 2 * run]])
        write_gz(f"{root}/pagamentos/{run}.json.gz", lines[:: 1 - 2 * run])
        write_gz(f"{root}/pagamentos/z{run}.json.gz", lines[:1])
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        s = JobSettings(f"{root}/pedidos", f"{root}/pagamentos", f"{root}/ledger", quarantine_path=f"{root}/bad")
        run_payment_ledger_job(spark, s)
        run_payment_ledger_job(spark, s)
        written.append({r.order_id: r for r in spark.read.parquet(s.output_path).collect()})
        assert [r.line for r in spark.read.parquet(s.quarantine_path).collect()] == ["{broken"]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert written[0] == written[1]
    nine = dt.datetime(2025, 7, 1, 9)
    assert [written[0][f"p{i}"].processed_at for i in range(5)] == [nine, nine, nine, dt.datetime(2025, 6, 30, 17), None]
    p0, p1 = written[0]["p0"], written[0]["p1"]
    assert (p0.copies, p0.known_order, p0.state, p0.created_at, p0.customer_id) == (2, True, "RJ", dt.datetime(2025, 6, 2, 10), 8)
    assert (p1.copies, p1.known_order, p1.state) == (1, False, None)


def test_lost_orders_by_file_together_or_again(spark, tmp_dir):
    t = [dt.datetime(2025, 5, 1, h) for h in range(5)]
    no, fraud = (False, 0.1), (True, 0.9)
    # Arrival, order, amount, approved, fraud check.
    messages = [
        (t[0], "stays", 5.0, False, no), (t[1], "stays", 9.0, False, no), (t[2], "stays", 9.0, False, no),
        (t[0], "paid", None, False, no), (t[3], "paid", 1.0, True, None), (t[4], "paid", 2.0, False, no),
        (t[1], "same file", 1.0, False, no), (t[1], "same file", 1.0, True, no),
        (t[0], "paid first", 1.0, True, no), (t[2], "paid first", 1.0, False, no),
        (t[0], "fraud", 1.0, False, fraud), (t[0], "unknown", 1.0, None, no), (t[0], None, 1.0, False, no),
    ]
    df = spark.createDataFrame(
        [(a, o, "PIX", m, ok, a, f) for a, o, m, ok, f in messages],
        "arrived_at timestamp_ntz, order_id string, payment_method string, amount double, approved boolean, processed_at timestamp_ntz, fraud_check struct<is_fraud boolean, score double>",
    )
    expected = {("stays", t[0], None, 9.0), ("paid", t[0], t[3], 2.0)}
    refresh_lost_orders(df, f"{tmp_dir}/at-once")
    for last in t:
        refresh_lost_orders(df.where(df.arrived_at <= last), f"{tmp_dir}/one-by-one")
        refresh_lost_orders(df.where(df.arrived_at <= last), f"{tmp_dir}/one-by-one")
    for store in ("at-once", "one-by-one"):
        assert {tuple(r) for r in lost_orders(spark, f"{tmp_dir}/{store}").collect()} == expected
    broken = df.withColumn("amount", df.amount / 0).withColumn("arrived_at", df.arrived_at + dt.timedelta(days=1))
    with pytest.raises(Exception):
        refresh_lost_orders(broken, f"{tmp_dir}/at-once")
    assert {tuple(r) for r in lost_orders(spark, f"{tmp_dir}/at-once").collect()} == expected


def test_stored_tables_join_without_a_shuffle(spark, tmp_dir):
    day = dt.datetime(2025, 7, 1)
    orders = [(f"o{i}", "Bule", 1.0, 1, day, "SP", i) for i in range(200)] + [(None, "Bule", 1.0, 1, day, "SP", 0)]
    payments = [(f"o{i % 250}", "PIX", float(i), False, day, (False, 0.1)) for i in range(400)]
    payments += [("o7", "PIX", float(i), False, day, (False, 0.1)) for i in range(300)] + [(None, "PIX", 1.0, False, day, (False, 0.1))]
    o, p = spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(payments, PAYMENTS_SCHEMA)
    store_by_order(o, p, "by_order", 4)
    assert {r.order_id for r in spark.table("by_order_payments_apart").collect()} == {"o7", None}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from paylens.plans.report import decline_report_rows

        plan = decline_report_rows(spark.table("by_order_orders"), spark.table("by_order_payments"))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert decline_report_stored(spark, "by_order").collect() == decline_report(o, p).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_line_numbers_do_not_shuffle_the_lines(spark, tmp_dir):
    write_gz(f"{tmp_dir}/pedidos/a.csv.gz", ["x", "", "y"])
    lines = read_landing_lines(spark, f"{tmp_dir}/pedidos")
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "x"), (2, ""), (3, "y")]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
