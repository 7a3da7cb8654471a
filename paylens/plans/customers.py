"""Customer-level views: lifetime summary, cohorts, decline streaks and return after the first order.

A few customers own several percent of all orders, so nothing here partitions
whole customers into one task over raw rows: per-order partial aggregates are
joined first, and the streak computation numbers steps with the skew-safe
numbering operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import is_legit_decline, month_start, wall_clock_micros
from paylens.operators.numbering import number_rows
from paylens.operators.weighted import pair_count, pair_sum, payment_totals
from paylens.plans.quality import order_current_version
from paylens.plans.settlement import CURRENT_ORDERS
from paylens.session import saved
from paylens.sources.tables import read_orders, read_payments


def customer_lifetime_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time, attempts, paid and legitimately declined amounts."""
    known = orders.where(F.col("customer_id").isNotNull())
    per_order = known.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    profile = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
    )
    p = payment_totals(
        payments,
        (),
        paid=F.sum(F.when(F.col("approved"), F.col("amount"))),
        declined=F.sum(F.when(is_legit_decline(), F.col("amount"))),
    )
    money = per_order.where(F.col("order_id").isNotNull()).join(p, "order_id").groupBy("customer_id").agg(
        pair_count().alias("attempts"), pair_sum("paid").alias("paid_amount"), pair_sum("declined").alias("declined_legit_amount")
    )
    return profile.join(money, "customer_id", "left").select(
        "customer_id",
        F.col("orders").cast("bigint"),
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(F.col("paid_amount"), F.lit(0.0)).alias("paid_amount"),
        F.coalesce(F.col("declined_legit_amount"), F.lit(0.0)).alias("declined_legit_amount"),
    )


def customer_lifetime_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lifetime_summary(read_orders(spark, folder), read_payments(spark, folder))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (SELECT * FROM purchase_orders WHERE customer_id IS NOT NULL),
prof AS (SELECT customer_id, count(DISTINCT order_id) AS orders, min(created_at) AS first_order_at,
                max(created_at) AS last_order_at FROM o GROUP BY customer_id),
m AS (SELECT o.customer_id, count(*) AS attempts,
             sum(p.amount) FILTER (WHERE p.approved) AS paid,
             sum(p.amount) FILTER (WHERE p.approved = false AND p.fraud_check.is_fraud = false) AS declined
      FROM o JOIN payment_attempts p ON o.order_id = p.order_id GROUP BY o.customer_id)
SELECT prof.customer_id, prof.orders, prof.first_order_at, prof.last_order_at,
       coalesce(m.attempts, 0) AS attempts, coalesce(m.paid, 0) AS paid_amount,
       coalesce(m.declined, 0) AS declined_legit_amount
FROM prof LEFT JOIN m ON prof.customer_id = m.customer_id
"""


def customer_cohorts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    Per (cohort_month, months_since): distinct customers and orders active in
    that month, and legitimate-decline pairs of those order rows.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    cohort = dated.groupBy("customer_id").agg(month_start(F.min("created_at")).alias("cohort_month"))
    rows = dated.select("customer_id", "order_id", month_start("created_at").alias("month")).join(cohort, "customer_id")
    rows = rows.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    per_order = rows.groupBy("cohort_month", "months_since", "customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    declines = payment_totals(payments.where(is_legit_decline()), ())
    with_declines = per_order.join(declines, "order_id", "left")
    return with_declines.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(pair_count(), F.lit(0)).alias("legit_declines"),
    ).select(
        "cohort_month",
        F.col("months_since").cast("int"),
        F.col("customers").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.col("legit_declines").cast("bigint"),
    )


def customer_cohorts_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohorts(read_orders(spark, folder), read_payments(spark, folder))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT * FROM purchase_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT customer_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month FROM o GROUP BY customer_id),
r AS (SELECT o.order_id, o.customer_id, c.cohort_month,
             CAST(datediff('month', c.cohort_month, CAST(date_trunc('month', o.created_at) AS DATE)) AS INTEGER) AS months_since
      FROM o JOIN c ON o.customer_id = c.customer_id),
d AS (SELECT order_id, count(*) AS n FROM payment_attempts
      WHERE approved = false AND fraud_check.is_fraud = false GROUP BY order_id)
SELECT r.cohort_month, r.months_since, count(DISTINCT r.customer_id) AS customers,
       count(DISTINCT r.order_id) AS orders, coalesce(sum(d.n), 0) AS legit_declines
FROM r LEFT JOIN d ON r.order_id = d.order_id
GROUP BY r.cohort_month, r.months_since
"""


def customer_decline_streaks(orders: DataFrame, payments: DataFrame, **numbering) -> DataFrame:
    """Longest run of consecutive legitimately declined steps per customer.

    A step is one processing time of a customer (all pairs at that time); it
    is a decline step when every pair at it is a legitimate decline. Steps are
    numbered per customer with a running count of the non-decline steps so
    far; decline steps that share that count form one run (gaps and islands).
    The numbering splits customers with very many steps over several tasks.
    """
    owners = orders.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "customer_id"
    ).distinct()
    per_time = payments.where(F.col("processed_at").isNotNull() & F.col("order_id").isNotNull()).groupBy(
        "order_id", "processed_at"
    ).agg(F.bool_and(F.coalesce(is_legit_decline(), F.lit(False))).alias("all_legit"))
    steps = owners.join(per_time, "order_id").groupBy("customer_id", "processed_at").agg(
        F.bool_and("all_legit").alias("decline_step")
    ).withColumn("other_step", (~F.col("decline_step")).cast("int"))
    numbered = number_rows(
        steps,
        "customer_id",
        "processed_at",
        number_col="step_no",
        count_col="steps",
        running_sums={"others_so_far": "other_step"},
        materialize=True,
        **numbering,
    )
    runs = numbered.where(F.col("decline_step")).groupBy("customer_id", "others_so_far").agg(
        F.count(F.lit(1)).alias("run"), F.first("steps").alias("steps")
    )
    return runs.groupBy("customer_id").agg(
        F.max("run").cast("bigint").alias("longest_streak"),
        F.sum("run").cast("bigint").alias("decline_steps"),
        F.first("steps").cast("bigint").alias("steps"),
    )


def customer_decline_streaks_at(spark: SparkSession, folder: str) -> DataFrame:
    return customer_decline_streaks(read_orders(spark, folder), read_payments(spark, folder))


CUSTOMER_DECLINE_STREAKS_SQL = """
WITH pairs AS (
  SELECT o.customer_id, p.processed_at,
         coalesce(p.approved = false AND p.fraud_check.is_fraud = false, false) AS legit
  FROM purchase_orders o JOIN payment_attempts p ON o.order_id = p.order_id
  WHERE o.customer_id IS NOT NULL AND p.processed_at IS NOT NULL),
steps AS (SELECT customer_id, processed_at, bool_and(legit) AS d FROM pairs GROUP BY customer_id, processed_at),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY processed_at) AS sn,
             count(*) OVER (PARTITION BY customer_id) AS steps FROM steps),
dn AS (SELECT *, sn - row_number() OVER (PARTITION BY customer_id ORDER BY processed_at) AS island,
              count(*) OVER (PARTITION BY customer_id) AS decline_steps FROM n WHERE d),
runs AS (SELECT customer_id, island, count(*) AS run, any_value(steps) AS steps,
                any_value(decline_steps) AS decline_steps FROM dn GROUP BY customer_id, island)
SELECT customer_id, max(run) AS longest_streak, any_value(decline_steps) AS decline_steps, any_value(steps) AS steps
FROM runs GROUP BY customer_id
"""


def return_after_first_order(orders: DataFrame, payments: DataFrame, days: int = 180) -> DataFrame:
    """Whether new customers come back within ``days``, by what happened to the payment of their first order.

    The first order was ``paid`` without a legitimate decline, ``recovered`` after one, ``lost`` to
    one, or ``other`` if neither was seen. Only customers whose first order is at least
    ``days`` older than the newest order count, so all are watched equally long.

    Customers are reduced to their first order before their other orders are joined to it;
    adaptive execution splits the orders of a large customer.
    """
    known = F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
    current = saved(
        order_current_version(orders).where(known).select("customer_id", "order_id", wall_clock_micros("created_at").alias("t")),
        "customer-orders",
    )
    span = days * 86_400_000_000  # microseconds
    newest = current.agg(F.max("t")).first()[0] or 0
    first = current.groupBy("customer_id").agg(F.min(F.struct("t", "order_id")).alias("first")).where(F.col("first.t") <= newest - span)
    first = saved(first.select("customer_id", F.col("first.t").alias("first_t"), F.col("first.order_id").alias("order_id")), "first-orders")
    later = F.col("t") - F.col("first_t")
    returned = (
        current.select("customer_id", "t").join(first, "customer_id").where((later > 0) & (later <= span))
        .select("customer_id", F.lit(1).alias("back")).distinct()
    )
    outcomes = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.bool_or("approved"), F.lit(False)).alias("approved"), F.coalesce(F.bool_or(is_legit_decline()), F.lit(False)).alias("declined")
    )
    outcome = (
        F.when(F.col("approved") & F.col("declined"), "recovered").when(F.col("approved"), "paid").when(F.col("declined"), "lost").otherwise("other")
    )
    judged = first.join(outcomes, "order_id", "left").join(returned, "customer_id", "left")
    counts = judged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("customers"), F.count("back").alias("returned"))
    return counts.withColumn("return_rate", F.col("returned") / F.col("customers"))


def return_after_first_order_at(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    return return_after_first_order(read_orders(spark, folder), read_payments(spark, folder), days)


RETURN_AFTER_FIRST_ORDER_SQL = f"""
WITH {CURRENT_ORDERS},
o AS (SELECT customer_id, order_id, created_at FROM current_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT customer_id, min(created_at) AS first_at, first(order_id ORDER BY created_at, order_id) AS order_id
      FROM o GROUP BY customer_id
      HAVING min(created_at) <= (SELECT max(created_at) FROM o) - INTERVAL 180 DAY),
p AS (SELECT order_id, count(*) FILTER (WHERE approved) > 0 AS approved,
             count(*) FILTER (WHERE approved = false AND fraud_check.is_fraud = false) > 0 AS declined
      FROM payment_attempts GROUP BY order_id),
c AS (SELECT CASE WHEN approved AND declined THEN 'recovered' WHEN approved THEN 'paid' WHEN declined THEN 'lost' ELSE 'other' END AS outcome,
             EXISTS (SELECT 1 FROM o WHERE o.customer_id = f.customer_id AND o.created_at > f.first_at
                                       AND o.created_at <= f.first_at + INTERVAL 180 DAY) AS returned
      FROM f LEFT JOIN p ON p.order_id = f.order_id)
SELECT outcome, count(*) AS customers, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM c GROUP BY outcome
"""
