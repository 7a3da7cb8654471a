"""Landing-file checks: parsed records, malformed lines, per-file profile, field drift.

These run on tables of landing lines (``source_file``, ``line_no``, ``line``),
one row per text line of a gzip landing file, so they can profile files
before a job loads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.landing import is_blank, is_one_object, json_field_drift as drift_of
from paylens.sources.landing import (
    ORDERS_KIND,
    PAYMENTS_KIND,
    malformed_lines,
    order_line_records,
    parse_order_lines,
    parse_payment_lines,
    payment_line_records,
)
from paylens.sources.tables import read_table


def _order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_csv_lines").select("source_file", "line_no", "line")


def _payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_json_lines").select("source_file", "line_no", "line")


def parse_order_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders from the stored landing CSV lines."""
    return parse_order_lines(_order_lines(spark, folder))


def parse_payment_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments from the stored landing JSON lines."""
    return parse_payment_lines(_payment_lines(spark, folder))


def quarantine_malformed_lines(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Every malformed landing line with its file, number, text, kind and reason."""
    return malformed_lines(order_line_records(order_lines), payment_line_records(payment_lines))


def quarantine_malformed_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_malformed_lines(_order_lines(spark, folder), _payment_lines(spark, folder))


def landing_file_profile(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Per landing file: line count, header check, data lines and malformed lines.

    One aggregation per file over the classified lines. Malformed lines are
    judged by the field rules whatever the header says.
    """
    o = order_line_records(order_lines).groupBy("source_file").agg(
        F.lit(ORDERS_KIND).alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("is_expected_header"))), F.lit(False)).alias("header_ok"),
        F.count_if(F.col("role") == "data").alias("data_lines"),
        F.count_if(F.col("problem").isNotNull()).alias("malformed_lines"),
    )
    p = payment_line_records(payment_lines).groupBy("source_file").agg(
        F.lit(PAYMENTS_KIND).alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        F.lit(None).cast("boolean").alias("header_ok"),
        F.count_if(F.col("role") == "data").alias("data_lines"),
        F.count_if(F.col("problem").isNotNull()).alias("malformed_lines"),
    )
    out = o.unionByName(p)
    return out.select(
        "source_file", "kind", *[F.col(c).cast("bigint").alias(c) for c in ("lines",)], "header_ok",
        F.col("data_lines").cast("bigint"), F.col("malformed_lines").cast("bigint"),
    )


def landing_file_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return landing_file_profile(_order_lines(spark, folder), _payment_lines(spark, folder))


LANDING_FILE_PROFILE_LINES_SQL = """
SELECT source_file, 'orders_csv' AS kind, count(*) AS lines,
       coalesce(bool_or(line_no = 1 AND line = 'id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente'), false) AS header_ok,
       count(*) FILTER (WHERE line_no > 1 AND NOT regexp_matches(line, '^\\s*$')) AS data_lines
FROM order_csv_lines GROUP BY source_file
UNION ALL
SELECT source_file, 'payments_json', count(*), NULL,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$'))
FROM payment_json_lines GROUP BY source_file
"""


def json_field_drift(payment_lines: DataFrame) -> DataFrame:
    """Lines and files per top-level field missing from, or extra to, the declared payment schema.

    Over non-blank lines that are complete JSON objects (wrongly typed values allowed).
    """
    lines = payment_lines.where(~is_blank(F.col("line")))
    objects = lines.where(is_one_object(F.col("line")))
    drift = objects.select("source_file", F.explode(drift_of(F.col("line"))).alias("d"))
    return drift.groupBy(F.col("d.field").alias("field"), F.col("d.drift").alias("drift")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files")
    )


def json_field_drift_at(spark: SparkSession, folder: str) -> DataFrame:
    return json_field_drift(_payment_lines(spark, folder))
