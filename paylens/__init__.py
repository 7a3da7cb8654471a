"""paylens: order and payment analytics on Spark.

The library finds payments that were declined without being classed as fraud
("legitimate declines", i.e. lost revenue), reports them per order, and builds
the audit, data-quality, landing-file, streaming and modelling jobs around that
report. Every function takes and returns Spark DataFrames; the caller owns the
SparkSession.

Layout:
    paylens.schemas      declared schemas of the tables and landing files
    paylens.sources      readers for stored tables and landing CSV/JSON files
    paylens.functions    column expressions (predicates, parsing, cleaning)
    paylens.operators    reusable DataFrame operators (join, filters, sort,
                         pre-aggregated pair counts, skew-safe numbering,
                         distributed exact quantiles)
    paylens.plans        the reports, audits and jobs built from them
    paylens.streaming    Structured Streaming versions of the report
    paylens.sinks        Parquet writers
"""

DEFAULT_YEAR = 2025

__all__ = ["DEFAULT_YEAR"]
