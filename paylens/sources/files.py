"""Direct readers of order CSV and payment JSON Lines files with declared schemas.

These are Spark's own file sources with the landing-file schema: gzip is
decoded by file suffix, a folder of files reads as one table, and malformed
records stop the read (``FAILFAST``). Columns come back under this library's
names. With ``strict=True`` the CSV header is checked against the declared
field names and :func:`validate` parses every column of every record once,
catching bad values in columns a query would not otherwise read.

The batch jobs read landing files line by line instead
(``paylens.sources.landing``), to report line numbers and to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.landing import PAYMENT_TEXT_SCHEMA, parse_iso_time
from paylens.schemas import ORDER_COLUMNS, ORDER_FILE_FIELDS, PAYMENT_COLUMNS

ORDER_FILE_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in zip(
            ORDER_FILE_FIELDS,
            [T.StringType(), T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType(), T.StringType(), T.LongType()],
        )
    ]
)


def read_orders_csv(
    spark: SparkSession, path: str, *, header: bool = True, sep: str = ";", strict: bool = False
) -> DataFrame:
    """Order CSV files at ``path`` (a file or a folder), fields bound by position."""
    reader = (
        spark.read.schema(ORDER_FILE_SCHEMA)
        .option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .option("enforceSchema", not strict)
    )
    df = reader.csv(path)
    return df.select(*[F.col(src).alias(dst) for src, dst in zip(ORDER_FILE_FIELDS, ORDER_COLUMNS)])


def read_payments_json(spark: SparkSession, path: str) -> DataFrame:
    """Payment JSON Lines files at ``path``, fields bound by exact name.

    A processing time may end in an offset, which is left out: the clock time stays as written.
    """
    df = spark.read.schema(PAYMENT_TEXT_SCHEMA).option("mode", "FAILFAST").json(path)
    fraud, text = F.col("avaliacao_fraude"), F.col("data_processamento")
    time = parse_iso_time(text)
    malformed = F.raise_error(F.concat(F.lit("Malformed processing time: "), text)).cast("timestamp_ntz")
    return df.select(
        F.col("id_pedido").alias("order_id"),
        F.col("forma_pagamento").alias("payment_method"),
        F.col("valor_pagamento").alias("amount"),
        F.col("status").alias("approved"),
        F.when(text.isNotNull() & time.isNull(), malformed).otherwise(time).alias("processed_at"),
        F.when(fraud.isNotNull(), F.struct(fraud["fraude"].alias("is_fraud"), fraud["score"].alias("score"))).alias(
            "fraud_check"
        ),
    ).select(*PAYMENT_COLUMNS)


def validate(df: DataFrame) -> None:
    """Parse every column of every record once (a no-op write); raises on a malformed record."""
    df.write.format("noop").mode("overwrite").save()
