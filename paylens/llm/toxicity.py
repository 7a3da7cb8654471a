"""Toxicity scores from class-conditional Kneser-Ney word models.

Each class has a Kneser-Ney distribution of words: a word counts as often as it
follows different words, so copies of a text add nothing. Both classes are smoothed
towards the counts they share, with the weight of ``PRIOR`` observations; an
expression that is too rare to tell them apart takes the shared estimate in both.
A text is judged by the difference of its two log-likelihoods over its distinct
words, normalised by length, and by its most telling word. A logistic regression,
fitted on labelled texts that the counts left out, turns these into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.kneser_ney import fold
from paylens.llm.storage import saved, slices
from paylens.llm.words import mix, scan
from paylens.sources.tables import read_table

#: Observations that the shared counts weigh in each class.
PRIOR = 3.0
#: Least difference of a word's log-likelihoods that counts as evidence.
TELLING = 1.0
#: Most labelled texts of each class that the model is fitted on, chosen by a hash of their id.
MAX_TEXTS = 20_000


@dataclass
class Classifier:
    """Telling words with the difference of their log-likelihoods, and the regression."""

    words: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    intercept: float


def _distinct_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    found = scan(texts, punctuation=False)
    rows = found.rows
    _, at = np.unique(mix(found.hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return rows[at], found.hashes[at]


def features(texts: list[str | None], words: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Per text: evidence per distinct word, per square root of them, and that of the most toxic word."""
    rows, hashes = _distinct_words(texts)
    told = np.zeros(len(hashes))
    if len(words):
        place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        told = np.where(words[place] == hashes, evidence[place], 0.0)
    length = np.bincount(rows, minlength=len(texts)) + 1
    total, most = np.bincount(rows, told, len(texts)), np.zeros(len(texts))
    np.maximum.at(most, rows, told)
    return np.stack([total / length, total / np.sqrt(length), most], axis=1)


def _sample(docs: DataFrame, labels: DataFrame, max_texts: int) -> DataFrame:
    """``label, weight, part, text`` of at most ``max_texts`` labelled texts of each class."""
    classes = []
    for label in (0, 1):
        mine = labels.where(F.col("label") == label)
        picked = mine.orderBy(F.xxhash64("id"), "id").limit(max_texts)
        n = mine.count()
        classes.append(picked.withColumn("weight", F.lit(max(1.0, n / max_texts))))
    chosen = classes[0].unionByName(classes[1])  # at most 2 x max_texts short rows
    texts = docs.join(F.broadcast(chosen), "id")
    return saved(texts.select("label", "weight", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)).alias("part"), "text"), "labelled-texts")


def _word_evidence(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = scan(part.column("text").to_pylist(), punctuation=False)
                before = np.roll(found.hashes, 1)
                before[found.first[:-1][found.counts > 0]] = 0
                label = part.column("label").to_numpy()[found.rows]
                _, at = np.unique(mix(before + np.uint64(3) * found.hashes) + label.astype(np.uint64), return_index=True)
                columns = [label[at], found.hashes[at].view(np.int64), before[at].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["label", "word", "before"])

    counts = (
        sample.mapInArrow(pairs, "label int, word long, before long").distinct()
        .groupBy("word").agg(*(F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)))
    )
    counts = saved(counts, "class-word-counts")
    totals = counts.agg(F.sum("n0"), F.sum("n1")).first()
    if not totals[0] or not totals[1]:
        return np.empty(0, np.uint64), np.empty(0)
    shared = (F.col("n0") + F.col("n1")) / sum(totals)
    ordinary, toxic = (F.log((F.col(f"n{c}") + PRIOR) / (shared * totals[c] + PRIOR)) for c in (0, 1))
    # A telling word has been seen several times, so these are few beside the words of the sample.
    told = counts.select("word", (toxic - ordinary).alias("told")).where(F.abs("told") > TELLING).toPandas()
    words = told["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], told["told"].to_numpy(float)[order]


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    max_texts: int = MAX_TEXTS,
) -> Classifier:
    """Fit on labelled texts; rows whose label is neither 0 nor 1 are left out.

    Without labelled texts of both classes every text gets the same score: the share
    of toxic ones among the labels, one half if there are none.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    sample = _sample(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), known, max_texts)
    words, evidence = _word_evidence(sample.where("part != 0"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = pa.array(features(part.column("text").to_pylist(), words, evidence).tolist(), pa.list_(pa.float64()))
                yield part.select(["label", "weight"]).append_column("features", values)

    left_out = saved(sample.where("part = 0").mapInArrow(measured, "label int, weight double, features array<double>"), "text-evidence")
    share = left_out.agg(F.sum(F.col("weight") * F.col("label")), F.sum("weight")).first()
    toxic, total = share[0] or 0.0, share[1] or 0.0
    if not 0 < toxic < total:
        return Classifier(words, evidence, np.zeros(3), float(np.log((toxic + 0.5) / (total - toxic + 0.5))))
    regression = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-3)
    model = regression.fit(left_out.withColumn("features", array_to_vector("features")))
    return Classifier(words, evidence, model.coefficients.toArray(), model.intercept)


def score(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text is toxic; null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = features(part.column("text").to_pylist(), classifier.words, classifier.evidence)
                odds = found @ classifier.weights + classifier.intercept
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))], ["doc_id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(scored, "doc_id long, score double")


def toxicity_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four folds of five; fold 0 is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score(docs, fit(docs, labels.where(fold() != 0)))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, classifier: Classifier, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    scored = "__toxicity_text"

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, scored):
                found = features(part.column(scored).to_pylist(), classifier.words, classifier.evidence)
                odds = found @ classifier.weights + classifier.intercept
                yield part.drop_columns(scored).filter(pa.array(odds < np.log(threshold / (1 - threshold))))

    return docs.withColumn(scored, F.col(text_column)).mapInArrow(kept, docs.schema)
