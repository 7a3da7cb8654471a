"""Repeated passages: hash every line and paragraph, keep each one's earliest occurrence.

Lines and paragraphs are normalised (A-Z lower-cased, white space between words
alike), hashed, and grouped over all texts; the occurrence in the lowest-ranked text
stays. Copied passages are often pasted into the middle of a line, so every sequence
of ``min_words`` words is hashed and grouped as well. A passage of that length or
longer is then found wherever it stands and up to its edges, and only if an earlier
text has the same words in the same order.

One row per word would be too many to group. Sequences are therefore filed under an
anchor, the least hash of the half as long sequences in them, which neighbours mostly
share. Equal sequences have equal anchors, so only those whose anchor comes up more
than once are grouped. What is repeated is stored as files of sorted hashes, which
tasks map into memory and look up text by text, so that no places are shuffled. These
files grow with the number of repeated words and need that much page cache, nothing
in the heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import mapped, shared_folder, slices, write_array
from paylens.llm.words import mix, run_hashes, scan
from paylens.sources.tables import read_table

_PLACE = np.uint64((1 << 24) - 1)
#: Most ranges that an index is cut into; every task that looks something up maps the files of all of them.
RANGES = 4096


class _Index:
    """Sorted 64-bit keys with a value each, in files by ranges of the key."""

    def __init__(self, table: DataFrame, name: str) -> None:
        """Store ``table``: its columns are key and value."""
        folder = shared_folder(table.sparkSession, name)
        self.parts = parts = min(RANGES, max(1, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

        def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
            if held:
                keys, values = (np.concatenate(c) for c in list(zip(*held))[:2])
                keys = keys.view(np.uint64)
                order = np.argsort(keys)
                file, part = uuid.uuid4().hex, int(held[0][2][0])
                row = {"part": part, "keys": write_array(folder, f"{file}.keys", keys[order]), "ranks": write_array(folder, f"{file}.values", values[order])}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("keys", pa.string()), ("ranks", pa.string())]))

        key, value = table.columns
        part = F.shiftright(F.shiftrightunsigned(key, 48) * parts, 16).cast("int")
        dealt = table.select(key, value, part.alias("part")).repartitionById(parts, F.col("part"))
        self.files = {r.part: (r.keys, r.ranks) for r in dealt.mapInArrow(written, "part int, keys string, ranks string").collect()}  # one row per range

    def opened(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {part: (mapped(keys, "<u8"), mapped(values, "<i8")) for part, (keys, values) in self.files.items()}

    def find(self, opened: dict[int, tuple[np.ndarray, np.ndarray]], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value."""
        found, out = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        order = np.argsort(keys)
        wanted = keys[order]
        bounds = np.searchsorted((wanted >> np.uint64(48)) * np.uint64(self.parts) >> np.uint64(16), np.arange(self.parts + 1))
        for part, (held, values) in opened.items():
            mine = slice(bounds[part], bounds[part + 1])
            at = np.minimum(np.searchsorted(held, wanted[mine]), len(held) - 1)
            found[order[mine]] = held[at] == wanted[mine]
            out[order[mine]] = values[at]
        return found, out


def _again(rows: np.ndarray, digests: np.ndarray, at: np.ndarray, apart: int) -> np.ndarray:
    """Whether the same text has an equal digest at least ``apart`` words earlier; ``at`` ascends."""
    keys = mix(digests + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    begun = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    out = np.empty(len(keys), bool)
    out[order] = ~new & (at[order] - at[order[begun]] >= apart)
    return out


def _anchors(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """For every sequence of ``min_words`` words the least hash of the half as long ones in it, with its place."""
    half = max(1, min_words // 2)
    at = np.arange(len(hashes) - half + 1)
    least = run_hashes(hashes, at, at + half) & ~_PLACE | at.astype(np.uint64) & _PLACE
    wide, width = 1, min_words - half + 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    return np.minimum(least[: wide - width], least[width - wide :]) if width > wide else least


def _units(texts: list[str | None], min_words: int) -> list[np.ndarray]:
    """Lines, paragraphs and word sequences: text, start, end, first word, word after the last, anchor, hash, whether the text had it before."""
    words = scan(texts)
    rows, n = words.rows, len(words.hashes)
    if not n:
        return [np.empty(0, np.int64)] * 5 + [np.empty(0, np.uint64)] * 2 + [np.empty(0, bool)]
    line = np.cumsum(words.data == 10)[words.offsets[rows] + words.starts]
    whole = words.characters(np.arange(len(texts)), np.diff(words.offsets) - 1)
    other = np.append(rows[1:] != rows[:-1], True)  # the next word is in another text
    start = np.where(np.append(True, other[:-1]), 0, words.characters(rows, words.starts))
    end = np.where(other, whole[rows], np.append(start[1:], 0))
    # A passage that ends with its line leaves the line break, a line takes it along.
    stop = np.where(~other & (np.append(line[1:], 0) != line), words.characters(rows, words.ends), end)

    turns = np.append(np.diff(line), 2)
    last = np.flatnonzero(turns > 0)
    ends = np.flatnonzero((turns > 1) | other)
    begins = np.append(0, ends[:-1] + 1)
    long = line[begins] != line[ends]
    at = np.concatenate([np.append(0, last[:-1] + 1), begins[long]])
    upto = np.concatenate([last, ends[long]]) + 1
    order = np.argsort(at, kind="stable")
    at, upto = at[order], upto[order]
    digest = run_hashes(words.hashes, at, upto)
    table = [rows[at], start[at], end[upto - 1], at, upto, digest, digest, _again(rows[at], digest, at, 1)]
    if n >= min_words:
        at = np.flatnonzero(rows[: n - min_words + 1] == rows[min_words - 1 :])
        upto = at + min_words
        digest = run_hashes(words.hashes, at, upto)
        more = [rows[at], start[at], stop[upto - 1], at, upto, _anchors(words.hashes, min_words)[at], digest, _again(rows[at], digest, at, min_words)]
        table = [np.concatenate(c) for c in zip(table, more)]
    return table


def _runs(cells: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Join spans that overlap or touch: text, start, end, first word and word after the last of each run, and the texts that keep it."""
    row, start, end, at, upto, first = cells
    text = row << 40
    reach = np.maximum.accumulate(text + end)
    a = np.flatnonzero(np.append(True, (text + start)[1:] > reach[:-1]))
    b = np.append(a[1:], len(row))
    kept_in = [np.unique(first[x:y]) for x, y in zip(a.tolist(), b.tolist())]
    return [row[a], start[a], (reach - text)[b - 1], at[a], np.maximum.reduceat(upto, a)], kept_in


def repeated_spans(docs: DataFrame, rank_column: str = "doc_id", text_column: str = "text", min_words: int = 20) -> DataFrame:
    """``rank, start, end, words, kept_in``: what to remove from which text.

    These are lines and paragraphs of any length, and passages within lines of
    ``min_words`` words or more. ``start`` and ``end`` are offsets in the original text,
    in code points; ``kept_in`` lists the ranks of the texts that keep the passage. The
    lowest rank keeps it, and of repeats within one text the first stays. Very short lines, down to a
    single word, count like any other. Texts of equal
    rank keep theirs alike; null ranks and null or empty texts take no part.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """The units of some texts at a time, with ranks."""
        for batch in batches:
            for part in slices(batch, "text"):
                found = _units(part.column("text").to_pylist(), min_words)
                yield [part.column("rank").to_numpy()[found[0]], *found]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, *_, anchor, _, _ in units(batches):
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[: len(anchor)]
            placed = mix(anchor[new] & ~_PLACE)  # being minima, anchors would crowd the low ranges
            keys, n = np.unique(placed, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["anchor", "n"])

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = common.opened()
        for rank, *_, anchor, digest, _ in units(batches):
            known = common.find(files, mix(anchor & ~_PLACE))[0]
            yield pa.RecordBatch.from_arrays([pa.array(digest[known].view(np.int64)), pa.array(rank[known])], ["digest", "rank"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = firsts.opened()
        for rank, row, start, end, at, upto, _, digest, again in units(batches):
            found, first = firsts.find(files, digest)
            first = np.where(found, first, rank)
            spare = np.flatnonzero(again | (first < rank))
            if len(spare):
                spare = spare[np.lexsort((start[spare], row[spare]))]
                (text, *places, a, b), kept_in = _runs([c[spare] for c in (row, start, end, at, upto, first)])
                ranks = rank[spare][np.searchsorted(row[spare], text)]
                columns = [pa.array(c) for c in (ranks, *places, b - a)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(kept_in, pa.list_(pa.int64()))], ["rank", "start", "end", "words", "kept_in"])

    source = docs.select(F.col(rank_column).cast("long").alias("rank"), F.col(text_column).alias("text")).where("rank is not null")
    counts = source.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    common = _Index(counts.where("n > 1"), "common-anchors")
    ranks = source.mapInArrow(likely, "digest long, rank long").groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    firsts = _Index(ranks.where("first < last").drop("last"), "first-texts")
    return source.mapInArrow(spans, "rank long, start long, end long, words long, kept_in array<long>")


def without_spans(docs: DataFrame, spans: DataFrame, rank_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``spans`` cut out of the text; texts without spans stay as they are.

    Spans belong to texts by rank, so ranks must differ between texts.
    """
    cuts = spans.groupBy(F.col("rank").alias("__rank")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__cuts"))
    text, size = F.col(text_column), F.size("__cuts")

    def piece(i):
        begin = F.when(i == 0, F.lit(0)).otherwise(F.try_element_at("__cuts", i)["end"])
        end = F.when(i == size, F.length(text)).otherwise(F.try_element_at("__cuts", i + 1)["start"])
        return F.substring(text, (begin + 1).cast("int"), (end - begin).cast("int"))

    rest = F.array_join(F.transform(F.sequence(F.lit(0), size), piece), "")
    return (
        docs.join(cuts, F.col(rank_column) == F.col("__rank"), "left")
        .withColumn(text_column, F.when(F.col("__cuts").isNull(), text).otherwise(rest))
        .drop("__rank", "__cuts")
    )


def repeated_spans_at(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that an earlier document holds already: one row per span to remove."""
    return repeated_spans(read_table(spark, folder, "documents")).withColumnRenamed("rank", "doc_id")
