"""The configured batch job: landing CSV and JSON files in, sorted decline report out.

Two variants share the reading and parsing:

* ``run_decline_report_job`` fails fast: if any landing line is malformed it
  raises before anything is written, so the previous report stays in place;
* ``run_decline_report_job_with_quarantine`` sets malformed lines, and whole
  CSV files with an unexpected header, aside in a quarantine table and reports
  over the rest.

Both log the row count of each source (warning on an empty one) and the row
counts after the join, the decline filter and the year filter, then write the
sorted report as Snappy Parquet, replacing the output folder. A rerun on the
same files gives the same output.

Run from the command line with a settings file::

    python -m paylens.plans.jobs settings.yaml

The settings hold the two input folders, the output folder, the CSV header
flag and separator and the year (see ``JobSettings.from_dict``).
"""

from __future__ import annotations

import json
import logging
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import DEFAULT_YEAR
from paylens.plans.report import decline_report, empty_state_as_null, stage_row_counts
from paylens.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from paylens.sinks import next_version, write_report
from paylens.sources.landing import (
    LINE_COLUMNS,
    ORDERS_KIND,
    PAYMENTS_KIND,
    order_line_records,
    payment_line_records,
    read_landing_lines,
)

log = logging.getLogger("paylens.jobs")


class MalformedInputError(RuntimeError):
    """A landing file holds malformed records; nothing was written."""


@dataclass(frozen=True)
class JobSettings:
    orders_path: str
    payments_path: str
    output_path: str
    csv_header: bool = True
    csv_sep: str = ";"
    year: int = DEFAULT_YEAR
    quarantine_path: str | None = None
    counts_path: str | None = None
    # Write the report under the field names of the source files.
    source_names: bool = False
    # Report columns to split the output into folders by, such as ("state",).
    partition_by: tuple[str, ...] = ()
    # Write every run's output beside the earlier ones (see ``paylens.sinks``) instead of over the last.
    versions: bool = False

    @classmethod
    def from_dict(cls, d: dict) -> "JobSettings":
        """Build settings from a nested dict.

        Keys: ``paths.pedidos`` (orders folder), ``paths.pagamentos`` (payments
        folder), ``paths.output``, optional ``paths.quarantine`` and
        ``paths.counts``; ``file_options.pedidos_csv.header`` and ``.sep``;
        ``year``; ``source_names``; ``partition_by`` (a list of
        report columns); ``versions``. Missing required keys raise ``KeyError``.
        """
        paths = d["paths"]
        csv_opts = d.get("file_options", {}).get("pedidos_csv", {})
        return cls(
            orders_path=paths["pedidos"],
            payments_path=paths["pagamentos"],
            output_path=paths["output"],
            csv_header=bool(csv_opts.get("header", True)),
            csv_sep=str(csv_opts.get("sep", ";")),
            year=int(d.get("year", DEFAULT_YEAR)),
            quarantine_path=paths.get("quarantine"),
            counts_path=paths.get("counts"),
            source_names=bool(d.get("source_names", False)),
            partition_by=tuple(d.get("partition_by", ())),
            versions=bool(d.get("versions", False)),
        )

    @classmethod
    def from_file(cls, path: str) -> "JobSettings":
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
        if path.endswith(".json"):
            return cls.from_dict(json.loads(text))
        import yaml

        return cls.from_dict(yaml.safe_load(text))


def read_sources(spark: SparkSession, settings: JobSettings, zone: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Classified and parsed order and payment lines, persisted; ``zone`` as in ``payment_line_records``."""
    orders = order_line_records(
        read_landing_lines(spark, settings.orders_path),
        header=settings.csv_header,
        sep=settings.csv_sep,
    )
    payments = payment_line_records(read_landing_lines(spark, settings.payments_path), zone)
    # Parsed once, used by the validation pass, the stage counts and the write.
    return orders.persist(StorageLevel.MEMORY_AND_DISK), payments.persist(StorageLevel.MEMORY_AND_DISK)


def _counts(records: DataFrame, name: str, bad: F.Column | None = None) -> DataFrame:
    bad = F.col("problem").isNotNull() if bad is None else bad
    return records.agg(
        F.lit(name).alias("source"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("role") == "data").alias("data_lines"),
        F.count_if(bad).alias("quarantined"),
        F.count_if((F.col("role") == "data") & ~bad).alias("parsed"),
    )


def _source_counts(orders: DataFrame, payments: DataFrame, order_bad: F.Column | None = None) -> list[dict]:
    """Lines read, data lines, set-aside and parsed records of both sources, in one action."""
    rows = _counts(orders, "orders", order_bad).unionByName(_counts(payments, "payments")).collect()
    return sorted((r.asDict() for r in rows), key=lambda c: c["source"])


def _log_sources(counts: list[dict]) -> None:
    for c in counts:
        log.info("%s: %d lines read, %d records parsed, %d set aside", c["source"], c["lines"], c["parsed"], c["quarantined"])
        if c["parsed"] == 0:
            log.warning("%s: no records; the report will be empty and replace the previous one", c["source"])


def _log_stages(orders: DataFrame, payments: DataFrame, year: int) -> dict:
    stages = {r.stage: r.rows for r in stage_row_counts(orders, payments, year).collect()}
    for stage, rows in stages.items():
        log.info("after %s: %d rows", stage, rows)
    return stages


def _valid_orders(records: DataFrame) -> DataFrame:
    return records.where((F.col("role") == "data") & F.col("problem").isNull()).select(*ORDER_COLUMNS)


def valid_payments(records: DataFrame) -> DataFrame:
    return records.where((F.col("role") == "data") & F.col("problem").isNull()).select(*PAYMENT_COLUMNS)


def _write(orders: DataFrame, payments: DataFrame, settings: JobSettings) -> None:
    if "state" in settings.partition_by:
        orders = empty_state_as_null(orders)
    report = decline_report(orders, payments, settings.year)
    write_report(
        report,
        next_version(report.sparkSession, settings.output_path) if settings.versions else settings.output_path,
        partition_by=settings.partition_by,
        source_names=settings.source_names,
    )


def run_decline_report_job(spark: SparkSession, settings: JobSettings) -> dict:
    """Fail-fast job. Raises ``MalformedInputError`` (writing nothing) on any malformed line."""
    orders, payments = read_sources(spark, settings)
    try:
        counts = _source_counts(orders, payments)
        bad = sum(c["quarantined"] for c in counts)
        if bad:
            first = (
                orders.where(F.col("problem").isNotNull()).select(*LINE_COLUMNS, "problem")
                .unionByName(payments.where(F.col("problem").isNotNull()).select(*LINE_COLUMNS, "problem"))
                .orderBy("source_file", "line_no")
                .first()
            )
            raise MalformedInputError(
                f"{bad} malformed landing lines; first at {first.source_file}:{first.line_no} ({first.problem})"
            )
        _log_sources(counts)
        o, p = _valid_orders(orders), valid_payments(payments)
        stages = _log_stages(o, p, settings.year)
        _write(o, p, settings)
        return {"sources": counts, "stages": stages}
    finally:
        orders.unpersist()
        payments.unpersist()


EXPECTED_HEADER_REASON = "unexpected_header"


def sorted_out(orders: DataFrame, payments: DataFrame, csv_header: bool) -> tuple[DataFrame, F.Column, DataFrame]:
    """The order lines, a condition for those to set aside, and the quarantine of both sources.

    Set aside are malformed lines and whole CSV files with an unexpected header.
    """
    if csv_header:
        # Files whose first line is not the expected header, joined back by
        # name: a join (split by adaptive execution if one file is huge)
        # rather than a window that would hold a whole file in one task.
        bad_files = (
            orders.where((F.col("line_no") == 1) & ~F.col("is_expected_header"))
            .select("source_file")
            .distinct()
            .withColumn("bad_header", F.lit(True))
        )
        orders = orders.join(bad_files, "source_file", "left").withColumn("file_ok", F.col("bad_header").isNull()).drop("bad_header")
    else:
        orders = orders.withColumn("file_ok", F.lit(True))
    order_bad = ~F.col("file_ok") | F.col("problem").isNotNull()
    quarantine = orders.where(order_bad).select(
        *LINE_COLUMNS,
        F.lit(ORDERS_KIND).alias("kind"),
        F.when(~F.col("file_ok"), F.lit(EXPECTED_HEADER_REASON)).otherwise(F.col("problem")).alias("reason"),
    ).unionByName(
        payments.where(F.col("problem").isNotNull()).select(
            *LINE_COLUMNS, F.lit(PAYMENTS_KIND).alias("kind"), F.col("problem").alias("reason")
        )
    )
    return orders, order_bad, quarantine


def run_decline_report_job_with_quarantine(spark: SparkSession, settings: JobSettings) -> dict:
    """Quarantining job: malformed lines and wrongly headed CSV files are set aside, the rest reported.

    Writes the report to ``output_path``, the quarantine (source_file,
    line_no, line, kind, reason) to ``quarantine_path`` and per-source counts
    of lines read, parsed and quarantined to ``counts_path``; each replaces
    what was there.
    """
    if not settings.quarantine_path:
        raise ValueError("the quarantine job needs settings.quarantine_path")
    orders, payments = read_sources(spark, settings)
    try:
        orders, order_bad, quarantine = sorted_out(orders, payments, settings.csv_header)
        counts = _source_counts(orders, payments, order_bad)
        _log_sources(counts)
        o = orders.where((F.col("role") == "data") & ~order_bad).select(*ORDER_COLUMNS)
        p = valid_payments(payments)
        stages = _log_stages(o, p, settings.year)
        quarantine.write.mode("overwrite").parquet(settings.quarantine_path)
        if settings.counts_path:
            spark.createDataFrame(
                [(c["source"], c["lines"], c["parsed"], c["quarantined"]) for c in counts],
                "source string, lines_read bigint, parsed bigint, quarantined bigint",
            ).write.mode("overwrite").parquet(settings.counts_path)
        _write(o, p, settings)
        return {"sources": counts, "stages": stages}
    finally:
        orders.unpersist()
        payments.unpersist()


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m paylens.plans.jobs SETTINGS [--quarantine]``; exit 1 on failure."""
    args = list(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    quarantine = "--quarantine" in args
    args = [a for a in args if a != "--quarantine"]
    if len(args) != 1:
        print("usage: python -m paylens.plans.jobs SETTINGS [--quarantine]", file=sys.stderr)
        return 2
    settings = JobSettings.from_file(args[0])
    spark = SparkSession.builder.appName("decline-report-job").getOrCreate()
    try:
        if quarantine:
            run_decline_report_job_with_quarantine(spark, settings)
        else:
            run_decline_report_job(spark, settings)
        return 0
    except Exception:
        log.exception("decline report job failed")
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
