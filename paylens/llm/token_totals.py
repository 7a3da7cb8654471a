"""Token totals by source, language and tokenizer version, kept current by deltas.

A batch of changes is reduced to signed sums and stored under its batch id; the
totals are the sum over all batches, so documents are never counted again. A batch
counts once however often it is delivered: a finished one is skipped, and if two
deliveries race, readers take the one whose folder name sorts first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.byte_bpe import encode

KEYS = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """``doc_id, tokenizer, tokens``: how many ids each text takes under a vocabulary."""
    coded = encode(docs, ranks)
    return coded.select("doc_id", F.lit(tokenizer).alias("tokenizer"), (F.length("ids") / 4).cast("long").alias("tokens"))


def inserted(rows: DataFrame) -> DataFrame:
    """Changes that add documents with their ``tokens``; a null count adds none."""
    return rows.select(*KEYS, F.lit(1).alias("documents"), F.coalesce(F.col("tokens").cast("long"), F.lit(0)).alias("tokens"))


def deleted(rows: DataFrame) -> DataFrame:
    """Changes that take documents away with the ``tokens`` they were counted with."""
    return inserted(rows).select(*KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(rows: DataFrame) -> DataFrame:
    """Changes from ``old_tokens`` to ``tokens`` for documents that stay."""
    change = F.coalesce(F.col("tokens").cast("long"), F.lit(0)) - F.coalesce(F.col("old_tokens").cast("long"), F.lit(0))
    return rows.select(*KEYS, F.lit(0).alias("documents"), change.alias("tokens"))


def _finished(folder: str) -> Iterator[tuple[str, str]]:
    """Batch id and folder of every batch that was written whole."""
    files, root = fs.FileSystem.from_uri(folder)
    found = files.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True))
    done = sorted(f.path.rsplit("/", 3)[-3:-1] for f in found if f.base_name == "_SUCCESS")
    first: dict[str, str] = {}
    for batch, attempt in done:
        first.setdefault(batch, attempt)
    return ((batch, f"{folder}/{batch}/{attempt}") for batch, attempt in first.items())


def commit(folder: str, batch: str, changes: DataFrame) -> bool:
    """Store a batch's signed sums under ``folder`` (a URI); False if the batch was there already."""
    if batch in dict(_finished(folder)):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{folder}/{batch}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all batches; groups that came to nothing are left out.

    Null sources and languages form groups of their own.
    """
    paths = [path for _, path in _finished(folder)]
    stored = spark.read.schema(_SUMS).parquet(*paths) if paths else spark.createDataFrame([], _SUMS)
    sums = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
