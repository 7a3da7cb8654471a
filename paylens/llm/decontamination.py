"""Benchmark items that leaked into training texts.

The test items form an inverted index with BM25 weights, each item's weights divided
by its score against itself, so that a passage holding the whole item scores 1.
Every passage of every text is a query. As in block-max WAND, upper bounds skip work
without changing the result: first the sum of each word's greatest weight over all
items, then its greatest weight in each block of items; only blocks that can reach the
threshold are scored. Whatever is retrieved is verified by the overlap of word runs,
for the question and for the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import slices
from paylens.llm.words import Words, scan
from paylens.sources.tables import read_table

K1, B = 1.2, 0.75
#: Items whose bounds are kept together.
BLOCK = 8
#: Items indexed at a time; a larger benchmark takes several passes over the texts.
ITEMS_PER_PASS = 50_000
#: Words in the runs that verify a match.
RUN = 3
_ANSWER = re.compile(r"(?<=[.?!:\n])\s+(?=\S)")
_RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, start long, end long"


@dataclass
class _Postings:
    """For each term the columns (items or blocks) that hold it, with weights."""

    begin: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_terms: int) -> _Postings:
        order = np.lexsort((columns, terms))
        return cls(np.searchsorted(terms[order], np.arange(n_terms + 1)), columns[order], weights[order])

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of each term: the index into ``terms``, and the place of the entry."""
        n = self.begin[terms + 1] - self.begin[terms]
        source = np.repeat(np.arange(len(terms)), n)
        return source, np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begin[terms], n)


@dataclass
class Index:
    """The inverted index of one group of items."""

    ids: list[int | None]
    parts: list[list[np.ndarray]]  # words of question and answer, as hashes
    terms: np.ndarray
    items: _Postings
    blocks: _Postings
    most: np.ndarray  # greatest weight of each term
    longest: int


def split_answer(text: str) -> tuple[str, str]:
    """An item's question and answer: the answer is its last sentence or line, if it has several."""
    cuts = list(_ANSWER.finditer(text.strip()))
    return (text.strip()[: cuts[-1].start()], text.strip()[cuts[-1].end() :]) if cuts else (text, "")


def build_index(ids: list[int | None], texts: list[str | None]) -> Index | None:
    """Index the items; those without words are left out."""
    split = [scan(split_answer(t or ""), punctuation=False) for t in texts]
    keep = [i for i, w in enumerate(split) if len(w.hashes)]
    if not keep:
        return None
    parts = [[split[i].hashes[a:b] for a, b in zip(split[i].first, split[i].first[1:])] for i in keep]
    lengths = np.array([len(split[i].hashes) for i in keep])
    item = np.repeat(np.arange(len(keep)), lengths)
    terms, term = np.unique(np.concatenate([split[i].hashes for i in keep]), return_inverse=True)
    pairs, often = np.unique(np.stack([term, item]), axis=1, return_counts=True)
    term, item = pairs
    held = np.bincount(term, minlength=len(terms))
    rare = np.log(1 + (len(keep) - held + 0.5) / (held + 0.5))
    weight = rare[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    weight /= np.bincount(item, weight)[item]
    most = np.zeros(len(terms))
    np.maximum.at(most, term, weight)
    blocks, into = np.unique(np.stack([term, item // BLOCK]), axis=1, return_inverse=True)
    bound = np.zeros(blocks.shape[1])
    np.maximum.at(bound, into, weight)
    return Index(
        [ids[i] for i in keep], parts, terms, _Postings.of(term, item, weight, len(terms)),
        _Postings.of(*blocks, bound, len(terms)), most, int(lengths.max()),
    )


def _passages(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of passages of ``2 * size`` words, one every ``size`` words.

    Any run of up to ``size`` words lies whole in one of them.
    """
    n = np.maximum(1, -(-found.counts // size) - 1) * (found.counts > 0)
    row = np.repeat(np.arange(len(n)), n)
    start = found.first[row] + size * (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
    return row, start, np.minimum(start + 2 * size, found.first[row + 1])


def retrieve(found: Words, index: Index, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, first word, end, item and score of every passage and item scoring ``threshold`` or more."""
    place = np.minimum(np.searchsorted(index.terms, found.hashes), len(index.terms) - 1)
    known = index.terms[place] == found.hashes
    bounds = np.concatenate(([0.0], np.cumsum(np.where(known, index.most[place], 0.0))))
    row, start, end = _passages(found, index.longest)
    hopeful = np.flatnonzero(bounds[end] - bounds[start] >= threshold - 1e-6)
    n_items, n_blocks = len(index.ids), -(-len(index.ids) // BLOCK)
    step = max(1, 4_000_000 // n_items)
    for at in range(0, len(hopeful), step):
        mine = hopeful[at : at + step]
        size = end[mine] - start[mine]
        passage = np.repeat(np.arange(len(mine)), size)
        word = np.repeat(start[mine] - (np.cumsum(size) - size), size) + np.arange(len(passage))
        passage, word = passage[known[word]], word[known[word]]
        both = np.unique(passage * len(index.terms) + place[word])  # a repeated word counts once
        passage, term = both // len(index.terms), both % len(index.terms)
        source, entry = index.blocks.expand(term)
        reach = np.bincount(passage[source] * n_blocks + index.blocks.column[entry], index.blocks.weight[entry], len(mine) * n_blocks)
        open_ = reach.reshape(len(mine), n_blocks) >= threshold - 1e-6
        some = open_.any(axis=1)[passage]
        passage, term = passage[some], term[some]
        source, entry = index.items.expand(term)
        live = open_[passage[source], index.items.column[entry] // BLOCK]
        source, entry = source[live], entry[live]
        scores = np.bincount(passage[source] * n_items + index.items.column[entry], index.items.weight[entry], len(mine) * n_items)
        for hit in np.flatnonzero(scores >= threshold).tolist():
            p = mine[hit // n_items]
            yield int(row[p]), int(start[p]), int(end[p]), hit % n_items, float(scores[hit])


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's word runs that the passage has; 1 for an empty part."""
    n = min(RUN, len(part))
    if not n:
        return 1.0
    runs = [{tuple(x[i : i + n]) for i in range(len(x) - n + 1)} for x in (part.tolist(), passage.tolist())]
    return len(runs[0] & runs[1]) / len(runs[0])


def leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", threshold: float = 0.6, min_overlap: float = 0.6,
) -> DataFrame:
    """One row per text and item that leaked into it: the best passage, by code points, and its scores.

    ``threshold`` is a share of the item's BM25 score against itself; question and
    answer must each share ``min_overlap`` of their word runs with the passage. Case of
    A-Z and ASCII punctuation don't count. Null and empty texts and items match nothing.
    """
    items = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    out = None
    for number in range(passes):
        group = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).orderBy("id").collect()
        index = build_index([r.id for r in group], [r.text for r in group])

        def searched(batches: Iterator[pa.RecordBatch], index: Index | None = index) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([(c.split()[0], {"long": pa.int64(), "double": pa.float64()}[c.split()[1]]) for c in _RESULT.split(",")])
            for batch in batches if index else ():
                for part in slices(batch, "text"):
                    found = scan(part.column("text").to_pylist(), punctuation=False)
                    best: dict[tuple[int, int], tuple] = {}
                    for row, start, end, item, score in retrieve(found, index, threshold):
                        overlaps = [_overlap(p, found.hashes[start:end]) for p in index.parts[item]]
                        if min(overlaps) >= min_overlap and score > best.get((row, item), (0.0,))[0]:
                            places = np.array([found.starts[start], found.ends[end - 1]])
                            best[row, item] = (score, *overlaps, *found.characters(np.array([row, row]), places).tolist())
                    ids = part.column("id").to_pylist()
                    rows = [(ids[row], index.ids[item], *values) for (row, item), values in best.items()]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        found = source.mapInArrow(searched, _RESULT)
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_leaks_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
