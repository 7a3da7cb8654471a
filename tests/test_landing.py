"""Landing lines: Spark parsing against a plain-Python statement of the rules, and file reading."""

import datetime as dt
import gzip
import os

import duckdb
import pytest

from paylens.plans.landing import (
    json_field_drift,
    landing_file_profile,
    quarantine_malformed_lines,
)
from paylens.sources.landing import parse_order_lines, parse_payment_lines, read_landing_lines, text_rows
from tests import landing_rules as R

LINES = "source_file string, line_no bigint, line string"


def stored(folder, table):
    return duckdb.sql(f"SELECT source_file, line_no, line FROM '{folder}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_malformed_lines_match_rules(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    ol, pl = stored(folder, "order_csv_lines"), stored(folder, "payment_json_lines")
    expected = {(f, n, "orders_csv") for f, n, l in ol if n > 1 and not R.blank(l) and R.csv_malformed(l)}
    expected |= {(f, n, "payments_json") for f, n, l in pl if not R.blank(l) and R.json_malformed(l)}
    got = quarantine_malformed_lines(spark.createDataFrame(ol, LINES), spark.createDataFrame(pl, LINES)).collect()
    assert {(r.source_file, r.line_no, r.kind) for r in got} == expected
    assert all(r.reason for r in got)


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_parsed_orders_match_rules(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    ol = stored(folder, "order_csv_lines")
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in parse_order_lines(spark.createDataFrame(ol, LINES)).collect()}
    expected = {(f, n): R.csv_record(l) for f, n, l in ol if n > 1 and not R.blank(l) and not R.csv_malformed(l)}
    assert got == expected


def test_parsed_payments(spark):
    # Made-up landing lines for the test.
    lines = [
        ("p/f.json.gz", 1, '{"id_pedido": "a", "forma_pagamento": "PIX", "valor_pagamento": 10.5, "status": false, '
         '"data_processamento": "2025-01-02T03:04:05.123456", "avaliacao_fraude": {"fraude": false, "score": 0.2}}'),
        ("p/f.json.gz", 2, '{"id_pedido": 123, "forma_pagamento": "CART\\u00c3O", "Status": true, "avaliacao_fraude": null}'),
        ("p/f.json.gz", 3, '{"id_pedido": "b", "avaliacao_fraude": {"score": 1}, "canal": "app"}'),
        ("p/f.json.gz", 4, "   "),
        ("p/f.json.gz", 5, '{"id_pedido": "c", "status": "false"}'),
        ("p/f.json.gz", 6, '{"id_pedido": "d", "valor_pagamento": 1'),
        ("p/f.json.gz", 7, '{"id_pedido": "e", "avaliacao_fraude": {"fraude": false, "score": "x"}}'),
        ("p/f.json.gz", 8, '{"id_pedido": "f", "data_processamento": "ontem"}'),
    ]
    df = spark.createDataFrame(lines, LINES)
    got = {r.line_no: r for r in parse_payment_lines(df).collect()}
    assert sorted(got) == [1, 2, 3]
    a = got[1]
    assert (a.order_id, a.payment_method, a.amount, a.approved) == ("a", "PIX", 10.5, False)
    assert a.processed_at == dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert (a.fraud_check.is_fraud, a.fraud_check.score) == (False, 0.2)
    b = got[2]
    assert (b.order_id, b.payment_method, b.approved, b.fraud_check) == ("123", "CARTÃO", None, None)
    c = got[3]
    assert c.fraud_check is not None and c.fraud_check.is_fraud is None and c.fraud_check.score == 1.0
    bad = {r.line_no for r in quarantine_malformed_lines(spark.createDataFrame([], LINES), df).collect()}
    assert bad == {5, 6, 7, 8}
    drift = {(r.field, r.drift): r.lines for r in json_field_drift(df).collect()}
    assert drift[("Status", "extra")] == 1 and drift[("canal", "extra")] == 1
    assert drift[("status", "missing")] == 4  # lines 2, 3, 7 and 8


@pytest.mark.parametrize(
    "line",
    # Made-up corrupt lines for the test: more than one value, text after the object, quotes of the wrong kind.
    ['{"id_pedido":"a"}{"id_pedido":"b"}', "{'id_pedido':'a'}", '{"id_pedido":"a"} x }', '{"id_pedido":"a"}}', '{"id_pedido":"a"}],{"x":1}', '{"id_pedido":"a"},{"x":1}'],
)
def test_only_one_complete_object_is_a_message(spark, line):
    df = spark.createDataFrame([("p/f", 1, line), ("p/f", 2, '{"id_pedido": "it\'s", "canal": [{"a": 1}]} ')], LINES)
    assert [r.order_id for r in parse_payment_lines(df).collect()] == ["it's"]
    assert {r.lines for r in json_field_drift(df).collect()} == {1}


def test_order_line_rules_on_built_lines(spark):
    # Made-up landing lines for the test, one per rule.
    header = R.HEADER
    lines = [
        ("o/a.csv.gz", 1, header),
        ("o/a.csv.gz", 2, 'x1;"Caneca; kit";10.50;2;2025-01-01T00:00:00;SP;7'),
        ("o/a.csv.gz", 3, "x2;Caneca;10,50;2;2025-01-01T00:00:00;SP;7"),
        ("o/a.csv.gz", 4, "x3;Caneca;10.50;2.0;2025-01-01T00:00:00;SP;7"),
        ("o/a.csv.gz", 5, "x4;Caneca;10.50;2;01/01/2025 00:00:00;SP;7"),
        ("o/a.csv.gz", 6, "x5;Caneca;10.50;2;2025-01-01T00:00:00;SP;abc"),
        ("o/a.csv.gz", 7, "x6;Caneca;10.50;2;2025-01-01T00:00:00;SP"),
        ("o/a.csv.gz", 8, ""),
        ("o/a.csv.gz", 9, "x7;;;;;;"),
        ("o/a.csv.gz", 10, "x8;Caneca;10.50;2;2025-02-30T00:00:00;SP;7"),
        ("o/a.csv.gz", 11, "x9;Caneca;10.50;99999999999999999999;2025-01-01T00:00:00;SP;7"),
        ("o/b.csv.gz", 1, "id_pedido;uf;valor_unitario;quantidade;data_criacao;produto;id_cliente"),
        ("o/b.csv.gz", 2, "y1;SP;1.00;1;2025-01-01T00:00:00;Caneca;8"),
    ]
    df = spark.createDataFrame(lines, LINES)
    parsed = {r.order_id: r for r in parse_order_lines(df).collect()}
    assert sorted(parsed) == ["x1", "x7", "y1"]
    assert parsed["x1"].product == "Caneca; kit" and parsed["x1"].quantity == 2
    assert parsed["x7"].product is None and parsed["x7"].created_at is None
    assert parsed["y1"].product == "SP" and parsed["y1"].state == "Caneca"
    bad = {r.line_no for r in quarantine_malformed_lines(df, spark.createDataFrame([], LINES)).collect() if r.source_file == "o/a.csv.gz"}
    assert bad == {3, 4, 5, 6, 7, 10, 11}
    prof = {r.source_file: r for r in landing_file_profile(df, spark.createDataFrame([], LINES)).collect()}
    assert (prof["o/a.csv.gz"].lines, prof["o/a.csv.gz"].header_ok, prof["o/a.csv.gz"].data_lines, prof["o/a.csv.gz"].malformed_lines) == (11, True, 9, 7)
    assert (prof["o/b.csv.gz"].header_ok, prof["o/b.csv.gz"].data_lines) == (False, 1)


def test_strict_payment_lines(spark):
    # Made-up landing lines for the test, each broken in one way, and the last three good.
    bad = [
        '{"id_pedido":"a"}{"id_pedido":"b"}', '{"id_pedido":"a"},{"id_pedido":"b"}', '{"id_pedido":"a"}}', '{"id_pedido":"a"} x',
        "{'id_pedido':'a'}", '{"valor_pagamento":"NaN"}', '{"valor_pagamento":NaN}', '{"avaliacao_fraude":{"score":"Infinity"}}',
        '{"data_processamento":"2025"}', '{"data_processamento":"2025-01-02"}', '{"data_processamento":20250102}',
    ]
    good = ['{"data_processamento":"2025-01-02T03:04:05Z"}', ' {"data_processamento":"2025-01-02T03:04:05-03:00"} ', '{}']
    df = spark.createDataFrame([("p/f.json.gz", i, line) for i, line in enumerate(bad + good, 1)], LINES)
    times = {r.line_no: r.processed_at for r in parse_payment_lines(df).collect()}
    assert times == {12: dt.datetime(2025, 1, 2, 3, 4, 5), 13: dt.datetime(2025, 1, 2, 3, 4, 5), 14: None}


def test_quotes_in_order_lines(spark):
    # Made-up landing lines for the test.
    rest = "10.50;2;2025-01-01T00:00:00;SP;7"
    names = {2: ('"back\\"', "back\\"), 3: ('"say ""oi"""', 'say "oi"'), 4: ('TV 42"', 'TV 42"'), 5: ('"a;b"', "a;b")}
    lines = [("o/a.csv.gz", i, f"x{i};{raw};{rest}") for i, (raw, _) in names.items()]
    lines += [("o/a.csv.gz", 6, f'x6" ;TV 42";{rest}'), ("o/a.csv.gz", 7, f'x7;"open;{rest}')]
    got = {r.line_no: r["product"] for r in parse_order_lines(spark.createDataFrame(lines, LINES)).collect()}
    assert got == {i: name for i, (_, name) in names.items()} | {6: 'TV 42"'}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_field_drift_matches_rules(spark, request, folder_name):
    stored_lines = stored(request.getfixturevalue(folder_name), "payment_json_lines")
    lines, files = {}, {}
    for name, _, line in stored_lines:
        for key in R.json_drift(line) or []:
            lines[key] = lines.get(key, 0) + 1
            files.setdefault(key, set()).add(name)
    got = {(r.field, r.drift): (r.lines, r.files) for r in json_field_drift(spark.createDataFrame(stored_lines, LINES)).collect()}
    assert got == {key: (n, len(files[key])) for key, n in lines.items()}


def write_gz(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_landing_files(spark, tmp_dir):
    write_gz(f"{tmp_dir}/pedidos/part-1.csv.gz", "h\nl2\n\nl4\n")
    write_gz(f"{tmp_dir}/pedidos/part-2.csv.gz", "")
    write_gz(f"{tmp_dir}/pedidos/part-3.csv.gz", "h\r\nonly")
    rows = sorted(tuple(r) for r in read_landing_lines(spark, f"{tmp_dir}/pedidos").collect())
    assert rows == [
        ("pedidos/part-1.csv.gz", 1, "h"),
        ("pedidos/part-1.csv.gz", 2, "l2"),
        ("pedidos/part-1.csv.gz", 3, ""),
        ("pedidos/part-1.csv.gz", 4, "l4"),
        ("pedidos/part-3.csv.gz", 1, "h"),
        ("pedidos/part-3.csv.gz", 2, "only"),
    ]


def test_missing_landing_folder_is_an_error(spark, tmp_dir):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        read_landing_lines(spark, f"{tmp_dir}/absent").collect()


def test_profile_matches_line_counts(spark, small):
    from paylens.plans.landing import LANDING_FILE_PROFILE_LINES_SQL, landing_file_profile_at

    con = duckdb.connect()
    for t in ("order_csv_lines", "payment_json_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    expected = {r[0]: tuple(r[1:]) for r in con.execute(LANDING_FILE_PROFILE_LINES_SQL).fetchall()}
    got = {r.source_file: (r.kind, r.lines, r.header_ok, r.data_lines) for r in landing_file_profile_at(spark, small).collect()}
    assert got == expected


def test_line_numbers_of_files_read_in_parts(spark, tmp_dir):
    # Made-up landing files for the test: blank last lines, a carriage return
    # inside a line, an empty file, and a plain file read in many small parts.
    write_gz(f"{tmp_dir}/pedidos/part-1.csv.gz", "h\nl2\n\n")
    write_gz(f"{tmp_dir}/pedidos/part-2.csv.gz", "")
    write_gz(f"{tmp_dir}/pedidos/part-3.csv.gz", "h\r\nx\ry")
    long = [f"row {i:04d} " + "x" * (i % 17) for i in range(1, 401)]
    with open(f"{tmp_dir}/pedidos/part-4.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(long) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = sorted(tuple(r) for r in read_landing_lines(spark, f"{tmp_dir}/pedidos").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {"part-1.csv.gz": ["h", "l2", ""], "part-3.csv.gz": ["h", "x\ry"], "part-4.csv": long}
    assert rows == [(f"pedidos/{name}", no, line) for name, lines in files.items() for no, line in enumerate(lines, 1)]


def test_lines_are_read_without_regular_expressions(spark, tmp_dir, capsys):
    # Made-up lines for the test.
    with open(f"{tmp_dir}/part-0.csv", "wb") as f:
        f.write(b"a\r\nb\rc\n\r\r\n\r\nlast")
    rows = text_rows(spark.read, tmp_dir)
    folder = os.path.basename(tmp_dir)
    assert [(r.source_file, r.line) for r in rows.collect()] == [(f"{folder}/part-0.csv", l) for l in ("a", "b\rc", "\r", "", "last")]
    rows.explain()
    assert "regexp" not in capsys.readouterr().out
