"""Direct fail-fast readers of order CSV and payment JSON files built by the tests."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from paylens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from paylens.sources.files import read_orders_csv, read_payments_json, validate
from paylens.sources.landing import parse_payment_lines, read_landing_lines

HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"


def write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


def test_orders_csv_folder_of_gzip_parts(spark, tmp_dir):
    # Made-up order files for the test.
    write_gz(f"{tmp_dir}/pedidos/a.csv.gz", [HEADER, 'o1;"Caneca; kit";10.50;2;2024-01-01T10:00:00;SP;1'])
    write_gz(f"{tmp_dir}/pedidos/b.csv.gz", [HEADER, "o2;Mesa;;1;2024-01-02T10:00:00; rj ;2", "o3;Cama;5.00;1;;MG;"])
    df = read_orders_csv(spark, f"{tmp_dir}/pedidos")
    assert df.columns == ORDER_COLUMNS
    rows = {r.order_id: r for r in df.collect()}
    assert rows["o1"].product == "Caneca; kit" and rows["o1"].unit_price == 10.5 and rows["o1"].quantity == 2
    assert rows["o1"].created_at == dt.datetime(2024, 1, 1, 10)
    assert rows["o2"].unit_price is None and rows["o2"].state == " rj "
    assert rows["o3"].created_at is None and rows["o3"].customer_id is None


def test_orders_csv_fails_fast_on_a_bad_value(spark, tmp_dir):
    # Made-up malformed file for the test: a decimal comma in the price.
    write_gz(f"{tmp_dir}/pedidos/a.csv.gz", [HEADER, "o1;Caneca;10,50;2;2024-01-01T10:00:00;SP;1"])
    with pytest.raises(Exception, match="FAILED_READ_FILE|Malformed"):
        validate(read_orders_csv(spark, f"{tmp_dir}/pedidos"))


def test_strict_read_checks_the_header(spark, tmp_dir):
    swapped = "id_pedido;uf;valor_unitario;quantidade;data_criacao;produto;id_cliente"
    write_gz(f"{tmp_dir}/pedidos/a.csv.gz", [swapped, "o1;SP;10.50;2;2024-01-01T10:00:00;Caneca;1"])
    assert read_orders_csv(spark, f"{tmp_dir}/pedidos").first().state == "Caneca"
    with pytest.raises(Exception):
        validate(read_orders_csv(spark, f"{tmp_dir}/pedidos", strict=True))


def test_payments_json(spark, tmp_dir):
    # Made-up payment messages for the test.
    write_gz(
        f"{tmp_dir}/pagamentos/a.json.gz",
        [
            '{"id_pedido": "o1", "forma_pagamento": "PIX", "valor_pagamento": 10.5, "status": false, '
            '"data_processamento": "2024-01-01T10:00:00.123456", "avaliacao_fraude": {"fraude": false, "score": 0.3}}',
            '{"id_pedido": 7, "Status": true, "canal": "app"}',
        ],
    )
    df = read_payments_json(spark, f"{tmp_dir}/pagamentos")
    assert df.columns == PAYMENT_COLUMNS
    rows = {r.order_id: r for r in df.collect()}
    assert rows["o1"].processed_at == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert rows["o1"].fraud_check.is_fraud is False and rows["o1"].fraud_check.score == 0.3
    assert rows["7"].approved is None and rows["7"].fraud_check is None


@pytest.mark.parametrize("offset", ["", "Z", "-03:00", "+0530"])
def test_offsets_of_payment_times_are_left_out(spark, tmp_dir, offset):
    line = f'{{"id_pedido": "o1", "data_processamento": "2025-01-02T03:04:05{offset}"}}'
    write_gz(f"{tmp_dir}/pagamentos/a.json.gz", [line])
    assert read_payments_json(spark, f"{tmp_dir}/pagamentos").first().processed_at == dt.datetime(2025, 1, 2, 3, 4, 5)
    lines = parse_payment_lines(read_landing_lines(spark, f"{tmp_dir}/pagamentos"))
    assert lines.first().processed_at == dt.datetime(2025, 1, 2, 3, 4, 5)


def test_payment_time_that_is_none_fails_the_read(spark, tmp_dir):
    # Made-up malformed message for the test.
    write_gz(f"{tmp_dir}/pagamentos/a.json.gz", ['{"id_pedido": "o1", "data_processamento": "ontem"}'])
    with pytest.raises(Exception, match="Malformed processing time"):
        validate(read_payments_json(spark, f"{tmp_dir}/pagamentos"))


def test_payments_json_fails_fast(spark, tmp_dir):
    # Made-up malformed message for the test: a boolean sent as text.
    write_gz(f"{tmp_dir}/pagamentos/a.json.gz", ['{"id_pedido": "o1", "status": "false"}'])
    with pytest.raises(Exception, match="FAILED_READ_FILE|Malformed"):
        validate(read_payments_json(spark, f"{tmp_dir}/pagamentos"))


def test_missing_path_is_an_error(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        read_orders_csv(spark, f"{tmp_dir}/absent")


def test_default_read_checks_only_what_the_query_reads(spark, tmp_dir):
    # Made-up files for the test: a bad price and a ragged row, in columns the report does not read.
    write_gz(
        f"{tmp_dir}/pedidos/a.csv.gz",
        [HEADER, "o1;Caneca;10,50;2;2024-01-01T10:00:00;SP;1", "o2;Mesa;1.00;1;2024-01-01T10:00:00;RJ"],
    )
    df = read_orders_csv(spark, f"{tmp_dir}/pedidos")
    assert sorted(r.order_id for r in df.select("order_id", "state").collect()) == ["o1", "o2"]
    with pytest.raises(Exception):
        validate(df)


def test_gzip_without_suffix_is_an_error(spark, tmp_dir):
    write_gz(f"{tmp_dir}/pagamentos/a.json", ['{"id_pedido": "o1", "status": false}'])
    with pytest.raises(Exception):
        validate(read_payments_json(spark, f"{tmp_dir}/pagamentos"))


def test_empty_folder_and_header_only_file_give_no_rows(spark, tmp_dir):
    write_gz(f"{tmp_dir}/pedidos/a.csv.gz", [HEADER])
    assert read_orders_csv(spark, f"{tmp_dir}/pedidos").count() == 0
