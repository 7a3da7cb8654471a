"""Landing files: gzip order CSV and payment JSON Lines, read line by line.

Lines are read one per row, plain files in parallel parts, and then get their
number within the file, which the quarantine and the file profile need. Parsing
works on a table of
``(source_file, line_no, line)``, whether it came from files or from a stored
table of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paylens.functions.landing import (
    csv_fields,
    csv_order_columns,
    csv_problem,
    is_blank,
    json_payment_columns,
    json_problem,
    json_record,
)
from paylens.schemas import ORDER_COLUMNS, ORDER_FILE_HEADER, PAYMENT_COLUMNS
from paylens.session import saved

ORDERS_KIND = "orders_csv"
PAYMENTS_KIND = "payments_json"
LINE_COLUMNS = ["source_file", "line_no", "line"]


def _source_name(path_col: str = "_metadata.file_path"):
    return F.substring_index(F.col(path_col), "/", -2)


def text_rows(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines one per row, with their file and where the part of the file they were read from begins."""
    # No regular expressions: they took longer than reading the lines.
    value = F.col("value")
    return reader.text(path, lineSep="\n").select(
        _source_name().alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(value.endswith("\r"), F.substr(value, F.lit(1), F.length(value) - 1)).otherwise(value).alias("line"),
    )


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: source_file, line_no (1-based), line.

    ``source_file`` is the file's folder name and file name (``pedidos/part-1.csv.gz``).
    The codec follows the file suffix. Lines end at a line feed; a carriage return
    before it is dropped, and one elsewhere is part of the line. A final line feed
    does not start an extra line; an empty file has no lines. A missing path is an error.
    """
    return number_file_lines(text_rows(spark.read, path))


def number_file_lines(rows: DataFrame) -> DataFrame:
    """Number the lines of text rows read one per row, with their file and block start.

    Rows of one block (a file split) are consecutive within one partition and
    in file order, so ``monotonically_increasing_id`` counts them. A table of
    one row per block (its row count and first id) gives, by running sums over
    the blocks of a file, the number of lines before each block. That table is
    stored first, so Spark knows its size and sends it to the lines instead of
    shuffling them, unless there are very many blocks. The text
    source reads the same files into the same partitions on every pass, so
    both passes see the same ids.
    """
    tagged = rows.withColumn("__id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("source_file", "block").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__id").alias("__first")
    )
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(
        blocks.select(
            F.col("source_file").alias("__file"),
            F.col("block").alias("__block"),
            "__first",
            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"),
        ),
        "file-parts",
    )
    joined = tagged.join(offsets, (F.col("source_file") == F.col("__file")) & (F.col("block") == F.col("__block")))
    return joined.select(
        "source_file",
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def order_line_records(lines: DataFrame, *, header: bool = True, sep: str = ";") -> DataFrame:
    """Classify and parse order CSV lines.

    Columns: the line columns, ``role`` ('header', 'blank' or 'data'),
    ``problem`` (null for a good data line), ``header_ok`` (line 1 equals the
    expected header) and the typed order columns.
    """
    fields = csv_fields(F.col("line"), sep)
    role = (
        F.when(F.lit(header) & (F.col("line_no") == 1), F.lit("header"))
        .when(is_blank(F.col("line")), F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    return lines.select(
        *LINE_COLUMNS,
        role.alias("role"),
        (F.col("line_no") == 1) & (F.col("line") == F.lit(ORDER_FILE_HEADER.replace(";", sep))),
        fields.alias("fields"),
    ).toDF(*LINE_COLUMNS, "role", "is_expected_header", "fields").select(
        *LINE_COLUMNS,
        "role",
        "is_expected_header",
        F.when(F.col("role") == "data", csv_problem(F.col("fields"))).alias("problem"),
        *csv_order_columns(F.col("fields")),
    )


def payment_line_records(lines: DataFrame, zone: str | None = None) -> DataFrame:
    """Classify and parse payment JSON lines (``role`` is 'blank' or 'data').

    With a ``zone``, processing times that carry an offset are moved to its wall clock.
    """
    record = json_record(F.col("line"))
    staged = lines.select(
        *LINE_COLUMNS,
        F.when(is_blank(F.col("line")), F.lit("blank")).otherwise(F.lit("data")).alias("role"),
        record.alias("record"),
    )
    return staged.select(
        *LINE_COLUMNS,
        "role",
        F.when(F.col("role") == "data", json_problem(F.col("line"), F.col("record"))).alias("problem"),
        *json_payment_columns(F.col("record"), zone),
    )


def parse_order_lines(lines: DataFrame, *, header: bool = True, sep: str = ";") -> DataFrame:
    """Typed order rows of the valid data lines, bound by position, with source_file and line_no."""
    recs = order_line_records(lines, header=header, sep=sep)
    return recs.where((F.col("role") == "data") & F.col("problem").isNull()).select(
        "source_file", "line_no", *ORDER_COLUMNS
    )


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Typed payment rows of the valid lines, bound by exact field name, with source_file and line_no."""
    recs = payment_line_records(lines)
    return recs.where((F.col("role") == "data") & F.col("problem").isNull()).select(
        "source_file", "line_no", *PAYMENT_COLUMNS
    )


def malformed_lines(order_records: DataFrame | None, payment_records: DataFrame | None) -> DataFrame:
    """Every malformed data line with its file, number, text, kind and reason."""
    parts = []
    if order_records is not None:
        parts.append(
            order_records.where(F.col("problem").isNotNull()).select(
                *LINE_COLUMNS, F.lit(ORDERS_KIND).alias("kind"), F.col("problem").alias("reason")
            )
        )
    if payment_records is not None:
        parts.append(
            payment_records.where(F.col("problem").isNotNull()).select(
                *LINE_COLUMNS, F.lit(PAYMENTS_KIND).alias("kind"), F.col("problem").alias("reason")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
