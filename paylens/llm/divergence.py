"""Source divergence audit: which sources of a language use words unlike the others.

The word counts come from single-pass in-memory indexing. A task counts the words of its texts by
language and source until its memory is full, then passes the counts on as runs sorted by
term, one for each shard of the vocabulary. Each shard merges its runs through a heap into the
total counts of one term after the other and keeps the terms that enough documents hold.

The distance of two sources is the sum over all kept terms of the difference of their smoothed
shares. For a term that neither source uses, that difference is the same each time. So
every pair starts with that amount for all terms, and each term then adds
corrections for the sources that use it.

Null texts, languages and sources count as empty strings. A language without kept terms has
distance 0 between all of its sources and no terms to report.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.storage import saved, slices
from paylens.sources.tables import read_table

#: Counts a task holds before it passes them on.
HELD = 700_000
#: Shares are in billionths, and every term counts as often as this more than it does.
SCALE, EXTRA = 1_000_000_000, 5
# Terms are runs of letters and of characters outside ASCII; A-Z count as a-z.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_RUN = "part int, lang string, sources array<string>, terms binary, documents binary, uses binary, source binary, counts binary"
_KEPT = "lang string, term string, sources array<string>, counts array<long>"


def _runs(counts: dict[str, dict[str, Counter]], documents: dict[str, Counter], parts: int) -> Iterator[pa.RecordBatch]:
    """Held counts as rows, one per language and shard, their terms in order."""
    for lang, found in documents.items():
        terms = sorted(found)
        place = {t: i for i, t in enumerate(terms)}
        shard = np.fromiter(map(crc32, terms), np.int64, len(terms)) % parts
        sources = list(counts[lang])
        used = [np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in counts[lang].values()]
        term = np.concatenate(used)
        source = np.repeat(np.arange(len(used), dtype=np.int32), list(map(len, used)))
        n = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in counts[lang].values()])
        order = np.lexsort((term, shard[term]))
        term, source, n = term[order], source[order], n[order]
        held = np.argsort(shard, kind="stable")
        uses = np.bincount(term, minlength=len(terms))
        bounds, begin = (np.searchsorted(s, np.arange(parts + 1)) for s in (shard[held], shard[term]))
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            mine, entries = held[bounds[part] : bounds[part + 1]], slice(begin[part], begin[part + 1])
            own = [terms[i] for i in mine.tolist()]
            row = {
                "part": part, "lang": lang, "sources": sources, "terms": b" ".join(own),
                "documents": np.array([found[t] for t in own], np.int64).tobytes(), "uses": uses[mine].tobytes(),
                "source": source[entries].tobytes(), "counts": n[entries].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("lang", pa.string()), ("sources", pa.list_(pa.string())),
                *[(c, pa.binary()) for c in ("terms", "documents", "uses", "source", "counts")],
            ]))


def _opened(run: dict) -> Iterator[tuple[bytes, int, list[tuple[str, int]]]]:
    """Term by term of a run: its documents, and the sources that use it with their counts."""
    documents, uses, counts = (np.frombuffer(run[c], np.int64).tolist() for c in ("documents", "uses", "counts"))
    names = [run["sources"][i] for i in np.frombuffer(run["source"], np.int32).tolist()]
    at = 0
    for term, n, used in zip(run["terms"].split(b" "), documents, uses):
        yield term, n, list(zip(names[at : at + used], counts[at : at + used]))
        at += used


def term_counts(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """``lang, term, sources, counts`` of the terms that ``min_documents`` documents of a language hold.

    ``docs`` has the columns text, lang and source.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
        for batch in batches:
            for some in slices(batch, "text"):
                for lang, source, text in zip(*(c.to_pylist() for c in some.columns)):
                    terms = text.translate(_LETTERS).split()
                    counts[lang][source].update(terms)
                    documents[lang].update(set(terms))
                if sum(len(c) for by_source in counts.values() for c in by_source.values()) > HELD:
                    yield from _runs(counts, documents, parts)
                    counts.clear()
                    documents.clear()
        yield from _runs(counts, documents, parts)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = defaultdict(list)
        for batch in batches:
            for run in batch.to_pylist():
                runs[run["lang"]].append(run)
        for lang, own in runs.items():
            kept = []
            for term, same in groupby(heapq.merge(*map(_opened, own), key=itemgetter(0)), itemgetter(0)):
                same = list(same)
                if sum(s[1] for s in same) >= min_documents:
                    sums = Counter()
                    for _, _, used in same:
                        for source, n in used:
                            sums[source] += n
                    kept.append({"lang": lang, "term": term.decode("utf-8", "replace"), "sources": list(sums), "counts": list(sums.values())})
                if len(kept) >= 10_000:
                    yield pa.RecordBatch.from_pylist(kept)
                    kept = []
            if kept:
                yield pa.RecordBatch.from_pylist(kept)

    return rows.mapInArrow(indexed, _RUN).repartitionById(parts, F.col("part")).mapInArrow(merged, _KEPT)


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + EXTRA) / total) in whole numbers, in two steps so that nothing overflows."""
    step = 100_000
    whole, rest = np.divmod((count + EXTRA) * step, total)
    return 1 + whole * (SCALE // step) + rest * (SCALE // step) // total


class _Language:
    """The sources of one language: their place, the smoothed number of words of each, and the share of an unused term."""

    def __init__(self, rows: list):
        self.names = [r.source for r in rows]
        self.place = {name: i for i, name in enumerate(self.names)}
        extra = EXTRA * rows[0].terms
        self.totals = np.array([r.words + extra for r in rows], np.int64)
        self.all = np.int64(sum(r.words for r in rows) + extra)
        self.unused = _share(np.zeros(len(rows), np.int64), np.maximum(self.totals, 1))
        self.apart = np.abs(self.unused[:, None] - self.unused)

    def shares(self, sources: list[str], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sources that use a term, and its share in each."""
        at = np.array([self.place[s] for s in sources])
        return at, _share(np.array(counts, np.int64), self.totals[at])


def divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by distance; part ``term`` the
    ``top_terms`` terms that the source uses more than the language does, by the
    difference of their shares. Ties go by item.
    """
    kept = saved(term_counts(docs, min_documents), "kept-terms")
    uses = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("u")).groupBy("lang", F.col("u.sources").alias("source"))
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = saved(
        groups.join(uses.agg(F.sum("u.counts").alias("words")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
        .na.fill(0, ["words", "terms"]),
        "source-sizes",
    )
    by_lang = defaultdict(list)
    for row in sizes.orderBy("lang", "source").collect():  # one row per source; the result has one for each pair of them
        by_lang[row.lang].append(row)
    languages = {lang: _Language(rows) for lang, rows in by_lang.items()}

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, term, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = languages[lang]
                at, share = own.shares(sources, counts)
                more = share - _share(np.int64(sum(counts)), own.all)
                out += [(lang, own.names[a], term, v) for a, v in zip(at.tolist(), more.tolist()) if v > 0]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["lang", "source", "item", "value"])

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang, _, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = languages[lang]
                total = sums.setdefault(lang, np.zeros_like(own.apart))
                at, share = own.shares(sources, counts)
                one = np.abs(share[:, None] - own.unused) - own.apart[at]  # only the first of the pair uses the term
                total[at] += one
                total[:, at] += one.T
                both = np.abs(share[:, None] - share) - own.apart[np.ix_(at, at)]
                total[np.ix_(at, at)] += both - one[:, at] - one[:, at].T
        for lang, total in sums.items():
            names = languages[lang].names
            for a, name in enumerate(names):
                columns = [pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names), pa.array(total[a])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    found = "lang string, source string, item string, value long"
    apart = [(lang, a, b, int(v) * by_lang[lang][0].terms) for lang, own in languages.items() for a, row in zip(own.names, own.apart) for b, v in zip(own.names, row)]
    pairs = docs.sparkSession.createDataFrame(apart, found).unionByName(kept.mapInArrow(corrections, found)).where("source != item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
        kept.mapInArrow(telling, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")),
    ]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


def source_divergence_at(spark: SparkSession, folder: str) -> DataFrame:
    return divergence(read_table(spark, folder, "documents"))
