"""Views of the payment attempts on their own: volumes, rates, scores, copies, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.predicates import is_legit_decline
from paylens.functions.text import canonical_method
from paylens.operators.quantiles import exact_quantiles
from paylens.schemas import PAYMENT_COLUMNS
from paylens.sources.tables import read_payments


def daily_payment_volume(payments: DataFrame) -> DataFrame:
    """Per calendar day of processing: attempts, approvals, declines and their amounts."""
    return (
        payments.where(F.col("processed_at").isNotNull())
        .groupBy(F.to_date("processed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("approved")).alias("approved"),
            F.count_if(~F.col("approved")).alias("declined"),
            F.coalesce(F.sum(F.when(F.col("approved"), F.col("amount"))), F.lit(0.0)).alias("approved_amount"),
            F.coalesce(F.sum(F.when(~F.col("approved"), F.col("amount"))), F.lit(0.0)).alias("declined_amount"),
        )
    )


def daily_payment_volume_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_payment_volume(read_payments(spark, folder))


DAILY_PAYMENT_VOLUME_SQL = """
SELECT CAST(processed_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE approved) AS approved,
       count(*) FILTER (WHERE NOT approved) AS declined,
       coalesce(sum(amount) FILTER (WHERE approved), 0) AS approved_amount,
       coalesce(sum(amount) FILTER (WHERE NOT approved), 0) AS declined_amount
FROM payment_attempts WHERE processed_at IS NOT NULL GROUP BY 1
"""


def decline_rate_by_method(payments: DataFrame) -> DataFrame:
    """Approval and decline rates per stored payment method (spelling variants stay apart)."""
    g = payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("approved")).alias("approved"),
        F.count_if(~F.col("approved")).alias("declined"),
        F.count_if(F.col("approved").isNull()).alias("unknown"),
        F.count_if(is_legit_decline()).alias("legit_declines"),
    )
    decided = F.col("approved") + F.col("declined")
    return g.withColumn("decline_rate", F.when(decided > 0, F.col("declined") / decided))


def decline_rate_by_method_at(spark: SparkSession, folder: str) -> DataFrame:
    return decline_rate_by_method(read_payments(spark, folder))


DECLINE_RATE_BY_METHOD_SQL = """
SELECT payment_method, count(*) AS attempts,
       count(*) FILTER (WHERE approved) AS approved,
       count(*) FILTER (WHERE NOT approved) AS declined,
       count(*) FILTER (WHERE approved IS NULL) AS unknown,
       count(*) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) AS legit_declines,
       CASE WHEN count(approved) > 0
            THEN (count(*) FILTER (WHERE NOT approved)) / count(approved) END AS decline_rate
FROM payment_attempts GROUP BY payment_method
"""


def fraud_score_by_outcome(payments: DataFrame) -> DataFrame:
    """Score statistics per (approved, is_fraud) combination, nulls as their own values.

    The median and 90th percentile are exact (rank ceil(q n)). Scores have few
    decimals, so equal ones are counted first and only the counts are sorted.
    """
    scored = (
        payments.where(F.col("fraud_check.score").isNotNull())
        .groupBy("approved", F.col("fraud_check.is_fraud").alias("is_fraud"), F.col("fraud_check.score").alias("score"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    qs = exact_quantiles(
        scored,
        ["approved", "is_fraud"],
        "score",
        {"min_score": 0.0, "max_score": 1.0, "p50_score": 0.5, "p90_score": 0.9},
        weight="copies",
    )
    return qs.select(
        "approved",
        "is_fraud",
        F.col("n").alias("rows"),
        "min_score",
        "max_score",
        (F.col("sum") / F.col("n")).alias("avg_score"),
        "p50_score",
        "p90_score",
    )


def fraud_score_by_outcome_at(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_score_by_outcome(read_payments(spark, folder))


FRAUD_SCORE_BY_OUTCOME_SQL = """
WITH s AS (SELECT approved, fraud_check.is_fraud AS is_fraud, fraud_check.score AS score
           FROM payment_attempts WHERE fraud_check.score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY approved, is_fraud ORDER BY score) AS rn,
             count(*) OVER (PARTITION BY approved, is_fraud) AS n FROM s)
SELECT approved, is_fraud, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS avg_score,
       max(score) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50_score,
       max(score) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS p90_score
FROM r GROUP BY approved, is_fraud
"""


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Each distinct payment row once, with its number of copies (re-delivered messages).

    Grouping compares all six columns with nulls equal to nulls, the struct
    included as a whole (a null struct differs from a struct of nulls).
    """
    return payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_payments_at(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_payments(read_payments(spark, folder))


DISTINCT_PAYMENTS_SQL = """
SELECT order_id, payment_method, amount, approved, processed_at, fraud_check, count(*) AS copies
FROM payment_attempts
GROUP BY order_id, payment_method, amount, approved, processed_at, fraud_check
"""


def payment_method_variants(payments: DataFrame) -> DataFrame:
    """Every stored spelling of a payment method with its canonical method and row count.

    Rows are counted per raw spelling first; the canonical form (trim, accent
    removal, upper case) is computed once per spelling afterwards.
    """
    spellings = (
        payments.where(F.col("payment_method").isNotNull())
        .groupBy(F.col("payment_method").alias("raw_method"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return spellings.select("raw_method", canonical_method("raw_method").alias("canonical"), "rows")


def payment_method_variants_at(spark: SparkSession, folder: str) -> DataFrame:
    return payment_method_variants(read_payments(spark, folder))


def decline_rate_vs_baseline(payments: DataFrame, days: int = 28) -> DataFrame:
    """Each day's decline rate per canonical payment method beside that of the ``days`` calendar days before it.

    The baseline pools the attempts of those days, so a day counts by its attempts and one
    without any adds nothing. Copies of a message count once; spellings of a method share its rows.
    """
    known = payments.where(F.col("processed_at").isNotNull() & F.col("approved").isNotNull())
    by_spelling = distinct_payments(known).groupBy("payment_method", F.to_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("approved")).alias("declined")
    )
    daily = by_spelling.groupBy(canonical_method("payment_method").alias("payment_method"), "day").agg(
        F.sum("attempts").alias("attempts"), F.sum("declined").alias("declined")
    )
    before = Window.partitionBy("payment_method").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    base = F.coalesce(F.sum("attempts").over(before), F.lit(0))
    return daily.select(
        "payment_method",
        "day",
        "attempts",
        "declined",
        (F.col("declined") / F.col("attempts")).alias("decline_rate"),
        base.alias("baseline_attempts"),
        F.when(base > 0, F.sum("declined").over(before) / base).alias("baseline_rate"),
    )


def decline_rate_vs_baseline_at(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    return decline_rate_vs_baseline(read_payments(spark, folder), days)


DECLINE_RATE_VS_BASELINE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_attempts WHERE processed_at IS NOT NULL AND approved IS NOT NULL),
d AS (SELECT replace(upper(strip_accents(trim(payment_method))) || '.', 'CARTAO.', 'CARTAO_CREDITO.') AS m,
             CAST(processed_at AS DATE) AS day, approved FROM p),
g AS (SELECT rtrim(m, '.') AS payment_method, day, count(*) AS attempts, count(*) FILTER (WHERE NOT approved) AS declined
      FROM d GROUP BY m, day)
SELECT payment_method, day, attempts, declined, declined / attempts AS decline_rate,
       coalesce(sum(attempts) OVER w, 0)::BIGINT AS baseline_attempts,
       sum(declined) OVER w / sum(attempts) OVER w AS baseline_rate
FROM g
WINDOW w AS (PARTITION BY payment_method ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
