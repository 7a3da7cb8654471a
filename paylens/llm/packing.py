"""Best-two-fit packing: documents put together into training sequences of a fixed size.

A sequence is first filled greedily, always with the longest document that still fits. Then its
smallest document is taken out if two unpacked ones fill the wider gap more tightly.

Only the length of a document matters for that, so the plan is made from the number of
documents of each length, whatever the size of the corpus: a pattern of lengths is
repeated for as long as there are documents for it. Each document then looks up its place by its
number among those of its length. These numbers come from counts per task and length, so a
length that most documents share needs no task of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.recurring import piece_encoder
from paylens.llm.storage import saved, slices
from paylens.sources.tables import read_table


class _Stock:
    """How many documents of each length are left."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self._refresh()

    def _refresh(self) -> None:
        lengths = np.where(self.left > 0, np.arange(len(self.left)), 0)
        self.fits = np.maximum.accumulate(lengths)  # the longest one left that fits a gap; 0 if none

    def take(self, length: int, n: int = 1) -> None:
        before = self.left[length]
        self.left[length] -= n
        if (before > 0) != (self.left[length] > 0):
            self._refresh()

    def tightest_pair(self, gap: int) -> tuple[int, int]:
        """The two lengths left with the largest sum within ``gap``; zeros if there are none."""
        if gap < 2:
            return 0, 0
        first = np.flatnonzero(self.left[:gap] > 0)
        second = self.fits[np.minimum(first, gap - first)]  # the shorter one of the pair
        twice = (second == first) & (self.left[first] < 2)
        second = np.where(twice, self.fits[np.maximum(first - 1, 0)], second)
        sums = np.where(second > 0, first + second, 0)
        if not len(sums) or not sums.max():
            return 0, 0
        best = len(sums) - 1 - int(sums[::-1].argmax())
        return int(first[best]), int(second[best])


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, for ``counts[n]`` documents of length n.

    The last length is the size of a sequence.
    """
    size, stock, out = len(counts) - 1, _Stock(counts), []
    while longest := int(stock.fits[size]):
        pattern, gap = [], size
        while longest:
            pattern.append(longest)
            stock.take(longest)
            gap -= longest
            longest = int(stock.fits[gap])
        if gap and len(pattern) > 1:
            smallest = pattern[-1]
            pair = stock.tightest_pair(gap + smallest)
            if sum(pair) > smallest:
                stock.take(smallest, -1)
                pattern[-1:] = pair
                for length in pair:
                    stock.take(length)
        lengths, uses = np.unique(pattern, return_counts=True)
        more = int((stock.left[lengths] // uses).min())
        for length, n in zip(lengths.tolist(), uses.tolist()):
            stock.take(length, n * more)
        out.append((pattern, 1 + more))
    return out


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Per run of documents of one length: length, number of the first, its sequence, offset there; sorted."""
    rows, used, sequence = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def encoded_pieces(docs: DataFrame, tokenizer_json: str, size: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids, part, no``: every text's ids and the end id, cut where they exceed ``size``.

    ``no`` counts the pieces of one length within ``part``, the task that encoded them.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = piece_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for some in slices(batch, "text"):
                coded = [ids + end for ids in encode(some.column("text").to_pylist())]
                n = np.array([len(ids) // 4 for ids in coded])
                row = np.repeat(np.arange(len(n)), -(-n // size))
                piece = np.arange(len(row)) - np.searchsorted(row, row)
                length = np.minimum(n[row] - piece * size, size)
                order = np.argsort(length, kind="stable")
                no = np.empty(len(row), np.int64)
                no[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
                no += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                ids = [coded[r][4 * size * p : 4 * size * (p + 1)] for r, p in zip(row.tolist(), piece.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size), pa.array(length),
                     pa.array(ids, pa.binary()), pa.array(np.full(len(row), part, np.int32)), pa.array(no)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "no"],
                )

    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary, part int, no long")


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (a stored table) with ``sequence_id`` and ``offset``: its sequence and place there.

    The pieces of a sequence follow each other from offset 0 without gaps.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece-counts")
    total = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        total[row.length] = row.n
    lengths, firsts, sequences, offsets = _places(plan(total))
    begin = np.searchsorted(lengths, np.arange(size + 2))

    numbered = pieces.join(counts.drop("n"), ["part", "length"]).withColumn("no", F.col("no") + F.col("before")).drop("part", "before")
    names = numbered.columns

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, no = batch.column("length").to_numpy(), batch.column("no").to_numpy()
            at = np.empty(len(no), np.int64)
            for n in np.unique(length).tolist():
                mine = length == n
                at[mine] = begin[n] + np.searchsorted(firsts[begin[n] : begin[n + 1]], no[mine], "right") - 1
            columns = [*batch.columns, pa.array(sequences[at] + no - firsts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = numbered.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(placed, schema).drop("no")


def assembled(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces joined into whole sequences."""
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"])).alias("ids"))


def packed_documents_at(spark: SparkSession, folder: str, size: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of ``size`` ids: place and CRC-32 of each piece."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = encoded_pieces(read_table(spark, folder, "documents"), f.read(), size)
    stored = saved(pieces.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    return packed(stored.drop("ids"), size).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
