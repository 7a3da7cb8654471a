"""Interpolated modified Kneser-Ney bigram model, counted in Spark.

Tasks count word pairs of their texts as sorted 64-bit hashes and deal them by ranges
of the first word's hash, so no raw pair is shuffled and a frequent word costs one entry
per different pair and task. Each range becomes files of sorted hashes and counts on shared
storage; a second, smaller exchange by word adds up what the ranges know of it: its
count, how many different words it follows, and the pairs it begins. Workers map the files into memory and look
up the words of many texts at once, in sorted order.

The model file set is as large as the corpus is varied: scoring needs that much page
cache or local disk on a machine, nothing in the heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import mapped, saved, shared_folder, slices, write_array
from paylens.llm.words import mix, scan
from paylens.sources.tables import read_table

#: Stand for the beginning and the end of a text.
BEGIN, END = np.uint64(0x5BE6), np.uint64(0xE4D0)
#: Words counted before a task sends on its counts.
HELD = 3_000_000
#: Most ranges that the model is cut into; every scoring task maps the files of all of them.
RANGES = 4096
_TOP = np.uint64(48)


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, previous word and word for all words of the texts, each text closed by ``END``."""
    found = scan(texts)
    words = np.insert(found.hashes, found.first[1:], END)
    counts = found.counts + 1
    before = np.roll(words, 1)
    before[np.cumsum(counts) - counts] = BEGIN
    return np.repeat(np.arange(len(counts)), counts), before, words


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash per pair; its top 16 bits are those of the first word, so that pairs compress well on the way."""
    return before >> _TOP << _TOP | mix(before * np.uint64(3) + words) >> np.uint64(16)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of one of each, and the sums of the values."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[at], order[at], *(np.add.reduceat(v[order], at) if len(at) else v for v in values)


def _dealt(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of the runs of sorted hashes that belong to each of ``parts`` ranges."""
    part = (hashes >> _TOP) * np.uint64(parts) >> np.uint64(16)
    return np.searchsorted(part, np.arange(parts + 1))


def _packets(parts: int, keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of packed arrays, one for each range that has values; ``keys`` are sorted."""
    at = _dealt(keys, parts)
    for part in np.flatnonzero(np.diff(at)).tolist():
        cells = [pa.array([c[at[part] : at[part + 1]].tobytes()], pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *cells], ["part", *"abcdef"[: len(cells)]])


def _gathered(batches: Iterator[pa.RecordBatch], types: list[str]) -> list[np.ndarray]:
    held: list[list[np.ndarray]] = [[np.empty(0, t)] for t in types]
    for batch in batches:
        for column, (into, kind) in enumerate(zip(held, types), 1):
            into += [np.frombuffer(x, kind) for x in batch.column(column).to_pylist()]
    return [np.concatenate(x) for x in held]


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts of 1, 2 and 3 or more, from how many entries have counts 1 to 4.

    Where a count is missing, as in tiny corpora, half a count is discounted.
    """
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    out = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else 0.5 for k in (1, 2, 3)]
    return np.clip(np.array([0.0, *out]), 0.0, [0, 1, 2, 3])


@dataclass
class Model:
    """Where the model's files are, and its totals."""

    pairs: list[dict]  # part, and URIs of hashes and counts
    words: list[dict]
    tokens: int
    distinct_words: int
    distinct_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float  # probability of a word that the training texts lack


def train(texts: DataFrame, text_column: str = "text") -> Model:
    """Count and store a model of the texts; null texts count as empty ones."""
    spark = texts.sparkSession
    folder = shared_folder(spark, "language-model")
    rows = texts.select(F.col(text_column).alias("text"))
    parts = min(RANGES, max(1, rows.rdd.getNumPartitions()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            before, words = (np.concatenate(x) for x in zip(*held))
            keys, at, n = _summed(pair_keys(before, words), np.ones(len(words), np.int32))
            yield from _packets(parts, keys, [before[at], words[at], n.astype("<i4")])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(sequences(part.column("text").to_pylist())[1:])
                size += len(held[-1][0])
                if size > HELD:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    counts = rows.mapInArrow(counted, "part int, a binary, b binary, c binary").repartitionById(parts, F.col("part"))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a range's pairs; pass on what is known of its first and second words."""
        before, words, n = _gathered(batches, ["<u8", "<u8", "<i4"])
        if not len(n):
            return
        keys, at, n = _summed(pair_keys(before, words), n.astype(np.int64))
        before, words = before[at], words[at]
        name = uuid.uuid4().hex
        files = {"keys": write_array(folder, f"{name}.pair-keys", keys), "counts": write_array(folder, f"{name}.pair-counts", n.astype("<i8"))}
        sizes = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        row = {"part": -1, "file": name, "first": int(keys[0] >> _TOP), "keys": files["keys"], "counts": files["counts"], "pairs": len(keys), "sizes": sizes}
        yield pa.RecordBatch.from_pylist([row], schema=schema)
        # Of each word: count, words it follows, and as first word the total, and pairs seen once, twice, more often.
        zero = np.zeros(len(n), np.int64)
        entries = np.concatenate([words, before])
        sums = _summed(
            entries,
            *(np.concatenate(x) for x in ((n, zero), (zero + 1, zero), (zero, n), (zero, n == 1), (zero, n == 2), (zero, n > 2))),
        )
        table = np.stack(sums[2:], axis=1).astype("<i8")
        bounds = _dealt(sums[0], parts)
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            mine = slice(bounds[part], bounds[part + 1])
            row = {"part": part, "words": sums[0][mine].tobytes(), "table": table[mine].tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([
        ("part", pa.int32()), ("file", pa.string()), ("first", pa.int32()), ("keys", pa.string()), ("counts", pa.string()),
        ("pairs", pa.int64()), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("table", pa.binary()),
    ])
    known = saved(
        counts.mapInArrow(paired, "part int, file string, first int, keys string, counts string, pairs long, sizes array<long>, words binary, table binary"),
        "word-statistics",
    )
    pairs = [r.asDict() for r in known.where("part < 0").select("first", "keys", "counts", "pairs", "sizes").collect()]  # one row per range
    distinct_pairs = sum(r["pairs"] for r in pairs)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = _gathered(batches, ["<u8", "<i8"])
        if not len(words):
            return
        keys, _, *sums = _summed(words, *table.reshape(-1, 6).T)
        name = uuid.uuid4().hex
        row = {
            "first": int(keys[0] >> _TOP),
            "keys": write_array(folder, f"{name}.words", keys),
            "table": write_array(folder, f"{name}.word-table", np.stack(sums, axis=1).astype("<i8")),
            "tokens": int(sums[0].sum()),
            "distinct": int((sums[0] > 0).sum()),
            "sizes": [int((sums[1] == k).sum()) for k in (1, 2, 3, 4)],
            "higher": int((sums[1] > 2).sum()),
        }
        yield pa.RecordBatch.from_pylist([row])

    words = [
        r.asDict()
        for r in saved(
            known.where("part >= 0").select("part", "words", "table").repartitionById(parts, F.col("part"))
            .mapInArrow(merged, "first long, keys string, table string, tokens long, distinct long, sizes array<long>, higher long"),
            "word-files",
        ).collect()
    ]  # one row per range
    sizes = [[sum(r["sizes"][k] for r in side) for k in range(4)] for side in (pairs, words)]
    distinct_words = sum(r["distinct"] for r in words)
    word_discounts = _discounts(sizes[1])
    left = word_discounts[1:] @ [*sizes[1][:2], sum(r["higher"] for r in words)] / distinct_pairs if distinct_pairs else 1.0
    return Model(
        sorted(pairs, key=lambda r: r["first"]), sorted(words, key=lambda r: r["first"]), sum(r["tokens"] for r in words),
        distinct_words, distinct_pairs, _discounts(sizes[0]), word_discounts, float(left / (distinct_words + 1)),
    )


class Lookup:
    """Finds sorted hashes in a model's mapped files."""

    def __init__(self, files: list[dict], column: str, dtype: str, width: int = 1):
        self._bounds = np.array([f["first"] for f in files], np.uint64)
        self._files = [(mapped(f["keys"], "<u8"), mapped(f[column], dtype).reshape(-1, width)) for f in files]
        self._width, self._dtype = width, dtype

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The stored row of every key; zeros for unknown ones."""
        out = np.zeros((len(keys), self._width), self._dtype)
        order = np.argsort(keys)
        wanted = keys[order]
        at = np.append(np.searchsorted(wanted >> _TOP, self._bounds), len(wanted))
        for (stored, rows), a, b in zip(self._files, at[:-1].tolist(), at[1:].tolist()):
            if a < b:
                place = np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)
                hit = stored[place] == wanted[a:b]
                out[order[a:b][hit]] = rows[place[hit]]
        return out


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text its words, those known, and log10 probabilities under word counts alone and under the model.

    The end of a text counts as a word; null texts count as empty. With an empty
    training set every word has probability 1 under both.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = Lookup(model.pairs, "counts", "<i8"), Lookup(model.words, "table", "<i8", 6)
        d, e, total = model.pair_discounts, model.word_discounts, max(1, model.distinct_pairs)
        begin = words(np.array([BEGIN]))[0]
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                row, before, word = sequences(part.column("text").to_pylist())
                known = words(word)
                first = np.roll(known, 1, axis=0)
                first[before == BEGIN] = begin
                count, follows = known[:, 0], known[:, 1]
                low = (follows - e[np.minimum(follows, 3)]) / total + model.unseen
                seen = pairs(pair_keys(before, word))[:, 0].astype(np.float64)
                held = first[:, 3:] @ d[1:]
                high = (seen - d[np.minimum(seen, 3).astype(np.int64)] + held * low) / np.maximum(first[:, 2], 1)
                p = np.log10(np.where(first[:, 2] > 0, high, low))
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct_words + 1)))
                n = part.num_rows
                sums = [np.bincount(row, x, n) for x in (np.ones(len(row)), count > 0, base, p)]
                columns = [part.column("id"), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    result = rows.mapInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def fold(id_column: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def text_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on four folds of five; fold 1 is held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(fold() != 1))
    scores = score(docs, model)
    return scores.select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )
