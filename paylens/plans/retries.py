"""What happens around a payment attempt: how busy the customer was before it, what they try after a decline, and when.

Re-delivered copies of a payment message count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.predicates import is_legit_decline, wall_clock_micros
from paylens.operators.numbering import number_rows, with_following
from paylens.plans.payments import distinct_payments
from paylens.plans.quality import order_current_version
from paylens.session import saved
from paylens.sources.tables import read_orders, read_payments

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds
#: Upper ends of the waiting times told apart, in minutes: moments, an hour, six, a day, three days, a week.
WAITS = (5, 60, 360, 1440, 4320, 10080)
_COUNTS = ["attempts_last_hour", "declines_last_day", "orders_last_day"]


def payment_velocity(orders: DataFrame, payments: DataFrame, **numbering) -> DataFrame:
    """Every attempt of a known customer with their activity just before it, over all their orders.

    Attempts in the hour before, declined ones and different orders in the day before;
    exactly an hour or a day before still counts, the same instant does not.

    An attempt counts from its own time until an hour or a day later, and an order from
    each attempt until its next one or a day later. Each such span becomes a change of +1
    after its start and of -1 after its end, so a running sum over a customer's changes
    gives all three numbers, however many attempts a day holds. Large customers are summed in
    time ranges side by side.
    """
    buyers = order_current_version(orders).where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    known = payments.where(F.col("processed_at").isNotNull() & F.col("order_id").isNotNull())
    attempts = saved(
        distinct_payments(known).join(buyers, "order_id").select(
            "customer_id", "order_id", "payment_method", "amount", "approved", "processed_at", wall_clock_micros("processed_at").alias("t")
        ),
        "payment-attempts",
    )
    times = attempts.groupBy("customer_id", "order_id", "t").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("approved")).alias("declined")
    )
    times = saved(with_following(saved(times, "attempt-times"), "order_id", "t", {"next": "t"}, **numbering), "attempt-spans")

    def change(after, attempts_, declined, orders_):
        """A change that counts for attempts later than ``after``: even places hold attempts, odd ones changes."""
        values = zip(("at", *_COUNTS), (2 * after + 1, attempts_, declined, orders_))
        return F.struct(*[F.lit(v).cast("long").alias(name) for name, v in values])

    t, n, declined = F.col("t"), F.col("n"), F.col("declined")
    spans = F.array(
        change(t, n, declined, 1),
        change(t + HOUR, -n, 0, 0),
        change(t + DAY, 0, -declined, 0),
        change(F.least("next", t + DAY), 0, 0, -1),
    )
    changes = times.select("customer_id", F.inline(spans)).where("attempts_last_hour != 0 or declines_last_day != 0 or orders_last_day != 0")
    row = [c for c in attempts.columns if c not in ("customer_id", "t")]
    asked = attempts.select("customer_id", F.struct(*row).alias("row"), (2 * t).alias("at"), *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    summed = number_rows(
        asked.unionByName(changes, allowMissingColumns=True), "customer_id", "at",
        count_col=None, running_sums={f"{c}_": c for c in _COUNTS}, **numbering,
    )
    return summed.where(F.col("row").isNotNull()).select("customer_id", "row.*", *[F.col(f"{c}_").alias(c) for c in _COUNTS])


def payment_velocity_at(spark: SparkSession, folder: str) -> DataFrame:
    return payment_velocity(read_orders(spark, folder), read_payments(spark, folder))


PAYMENT_VELOCITY_SQL = """
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS LAST,
           (product IS NOT NULL)::INT + (unit_price IS NOT NULL)::INT + (quantity IS NOT NULL)::INT
             + (created_at IS NOT NULL)::INT + (state IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT DESC,
           product DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
           state DESC NULLS LAST, customer_id DESC NULLS LAST) AS version
  FROM purchase_orders WHERE order_id IS NOT NULL),
a AS (SELECT DISTINCT o.customer_id, p.* FROM payment_attempts p JOIN versions o ON o.order_id = p.order_id
      WHERE o.version = 1 AND o.customer_id IS NOT NULL AND p.processed_at IS NOT NULL)
SELECT customer_id, order_id, payment_method, amount, approved, processed_at,
       count(*) OVER (PARTITION BY customer_id ORDER BY processed_at
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS attempts_last_hour,
       count(*) FILTER (WHERE approved = false) OVER day AS declines_last_day,
       count(DISTINCT order_id) OVER day AS orders_last_day
FROM a
WINDOW day AS (PARTITION BY customer_id ORDER BY processed_at
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def retry_method_switches(payments: DataFrame, **numbering) -> DataFrame:
    """After a legitimate decline: the methods tried next on the order and how often they are approved.

    All attempts at the next time are retries; declines without any are counted per
    method with ``retried`` false. Methods are as stored, null among them.

    Attempts are first counted per order, time and method, so that a time is one row
    whatever happened at it, and the following row holds all retries.
    """
    known = payments.where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    by_method = distinct_payments(known).groupBy("order_id", "processed_at", "payment_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("approved")).alias("approved"),
        F.count("approved").alias("decided"),
        F.count_if(is_legit_decline()).alias("declines"),
    )
    methods = F.collect_list(F.struct("payment_method", "attempts", "approved", "decided", "declines"))
    times = saved(by_method.groupBy("order_id", "processed_at").agg(methods.alias("methods")), "attempts-by-time")
    followed = with_following(times, "order_id", "processed_at", {"retries": "methods"}, **numbering)
    declines = followed.select(F.explode("methods").alias("d"), "retries").where("d.declines > 0")
    cases = declines.select("d", F.explode_outer("retries").alias("r")).select(
        F.col("d.payment_method").alias("from_method"),
        F.col("r").isNotNull().alias("retried"),
        F.col("r.payment_method").alias("to_method"),
        (F.col("d.declines") * F.coalesce("r.attempts", F.lit(1))).alias("cases"),
        (F.col("d.declines") * F.coalesce("r.approved", F.lit(0))).alias("approved"),
        (F.col("d.declines") * F.coalesce("r.decided", F.lit(0))).alias("decided"),
    )
    sums = cases.groupBy("from_method", "retried", "to_method").agg(*[F.sum(c).alias(c) for c in ("cases", "approved", "decided")])
    rate = F.when(F.col("decided") > 0, F.col("approved") / F.col("decided"))
    return sums.withColumn("approval_rate", rate).drop("decided")


def retry_method_switches_at(spark: SparkSession, folder: str) -> DataFrame:
    return retry_method_switches(read_payments(spark, folder))


RETRY_METHOD_SWITCHES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_attempts WHERE order_id IS NOT NULL AND processed_at IS NOT NULL),
times AS (SELECT order_id, processed_at, lead(processed_at) OVER (PARTITION BY order_id ORDER BY processed_at) AS next
          FROM (SELECT DISTINCT order_id, processed_at FROM p)),
cases AS (SELECT d.payment_method AS from_method, r.order_id IS NOT NULL AS retried, r.payment_method AS to_method, r.approved
          FROM p d JOIN times t ON t.order_id = d.order_id AND t.processed_at = d.processed_at
          LEFT JOIN p r ON r.order_id = d.order_id AND r.processed_at = t.next
          WHERE d.approved = false AND d.fraud_check.is_fraud = false)
SELECT from_method, retried, to_method, count(*) AS cases, count(*) FILTER (WHERE approved) AS approved,
       CASE WHEN count(approved) > 0 THEN count(*) FILTER (WHERE approved) / count(approved) END AS approval_rate
FROM cases GROUP BY from_method, retried, to_method
"""


def retry_timing(payments: DataFrame, waits: tuple[int, ...] = WAITS, **numbering) -> DataFrame:
    """How often the next try after a legitimate decline is approved, by declined method and time until that try.

    It tells when to remind a customer to pay again. ``within_minutes`` is the least of ``waits``
    that the time doesn't exceed, null for longer ones. A decline counts as approved if any
    attempt at the order's next time is; one without a next attempt takes no part. Methods are as stored.

    An order's attempts are first counted per time and method, so that a time is one row; large
    orders are followed in time ranges side by side.
    """
    known = payments.where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    by_method = distinct_payments(known).groupBy("order_id", "processed_at", "payment_method").agg(
        F.count_if(F.col("approved")).alias("approved"), F.count_if(is_legit_decline()).alias("declines")
    )
    methods = F.collect_list(F.struct("payment_method", "declines"))
    times = saved(
        by_method.groupBy("order_id", "processed_at").agg(
            methods.alias("methods"), (F.sum("approved") > 0).alias("paid"), wall_clock_micros(F.col("processed_at")).alias("t")
        ),
        "attempts-by-time",
    )
    followed = with_following(times, "order_id", "t", {"next": "t", "then_paid": "paid"}, **numbering).where("next is not null")
    waited = F.col("next") - F.col("t")
    within = F.coalesce(*[F.when(waited <= minutes * 60_000_000, F.lit(minutes).cast("long")) for minutes in sorted(waits)])
    sums = (
        followed.select(within.alias("within_minutes"), "then_paid", F.explode("methods").alias("d"))
        .where("d.declines > 0")
        .groupBy(F.col("d.payment_method").alias("payment_method"), "within_minutes")
        .agg(F.sum("d.declines").alias("retried"), F.sum(F.when(F.col("then_paid"), F.col("d.declines")).otherwise(0)).alias("approved"))
    )
    return sums.withColumn("approval_rate", F.col("approved") / F.col("retried"))


def retry_timing_at(spark: SparkSession, folder: str) -> DataFrame:
    return retry_timing(read_payments(spark, folder))


RETRY_TIMING_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_attempts WHERE order_id IS NOT NULL AND processed_at IS NOT NULL),
times AS (SELECT order_id, processed_at, count(*) FILTER (WHERE approved) > 0 AS paid FROM p GROUP BY ALL),
followed AS (SELECT order_id, processed_at, lead(processed_at) OVER w - processed_at AS waited, lead(paid) OVER w AS then_paid
             FROM times WINDOW w AS (PARTITION BY order_id ORDER BY processed_at)),
cases AS (SELECT payment_method, then_paid,
                 CASE WHEN waited <= INTERVAL 5 MINUTE THEN 5 WHEN waited <= INTERVAL 1 HOUR THEN 60
                      WHEN waited <= INTERVAL 6 HOUR THEN 360 WHEN waited <= INTERVAL 1 DAY THEN 1440
                      WHEN waited <= INTERVAL 3 DAY THEN 4320 WHEN waited <= INTERVAL 7 DAY THEN 10080 END AS within_minutes
          FROM p JOIN followed USING (order_id, processed_at)
          WHERE approved = false AND fraud_check.is_fraud = false AND waited IS NOT NULL)
SELECT payment_method, within_minutes::BIGINT AS within_minutes, count(*) AS retried,
       count(*) FILTER (WHERE then_paid) AS approved, count(*) FILTER (WHERE then_paid) / count(*) AS approval_rate
FROM cases GROUP BY payment_method, within_minutes
"""
