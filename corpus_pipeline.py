"""From raw documents to token ids: the stages of a training corpus, each stored before the next begins.

A stage takes the documents that its predecessor kept and returns those it keeps, with
the same columns; the last returns their token ids. Rows count as documents of their own,
also where ids repeat or are missing: stages tell them apart by their place in the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import byte_bpe, decontamination, repeats, simhash, toxicity
from paylens.llm.storage import saved
from paylens.sources.tables import read_table


def _with_place(docs: DataFrame) -> DataFrame:
    """A stored table with a number for each row, the same on every reading."""
    return docs.withColumn("__place", F.monotonically_increasing_id())


def _without(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` without the rows whose place is in the single column of ``places``."""
    return docs.join(places.toDF("__dropped"), F.col("__place") == F.col("__dropped"), "left_anti").drop("__place")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not, judged by a model of the labelled documents."""
    labelled = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return toxicity.without_toxic(docs, toxicity.fit(*labelled))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    docs = _with_place(docs)
    groups = simhash.near_duplicates(docs, "__place")
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that was nothing else goes."""
    docs = _with_place(docs)
    spans = saved(repeats.repeated_spans(docs, "__place"), "repeated-spans")
    cut = repeats.without_spans(docs.withColumn("__length", F.length("text")), spans, "__place").drop("__place")
    changed = F.length("text") != F.col("__length")
    rest = cut.where(~F.coalesce(changed & ~F.col("text").rlike(r"\S"), F.lit(False)))
    return rest.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("__length")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _with_place(docs)
    found = decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark"), "__place")
    return _without(docs, saved(found.select("doc_id").distinct(), "leaked-documents"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each one's result stored as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
