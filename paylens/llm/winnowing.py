"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed, and of every ``WINDOW`` neighbouring
hashes the least is kept (the rightmost of equal ones), with its position. Two texts
that share ``GRAM + WINDOW - 1`` code points in a row share a kept hash. That is 12, so
texts from 20 on keep several, and share some with a copy whose last third was replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import slices
from paylens.llm.words import mix, run_hashes
from paylens.sources.tables import read_table

GRAM = 8
WINDOW = 5
_PLACE_BITS = np.uint64(20)
_BLOCK = (1 << 20) - WINDOW
_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double, positions array<int>"
)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes and their positions, in order of position.

    A text shorter than ``gram`` counts as one gram; an empty or null text has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    values = mix(codes.astype(np.uint64))
    n = max(1, len(codes) - gram + 1)
    hashes, places = [], []
    for at in range(0, n, _BLOCK):  # positions within a block fit the low bits of the keys
        m = min(_BLOCK + window - 1, n - at)
        starts = np.arange(m)
        keys = run_hashes(values[at : at + m + gram - 1], starts, np.minimum(starts + gram, len(codes) - at))
        keys = (keys >> _PLACE_BITS << _PLACE_BITS) | (np.uint64((1 << 20) - 1) - starts.astype(np.uint64))
        wide, width = 1, min(window, m)
        while 2 * wide <= width:
            keys = np.minimum(keys[:-wide], keys[wide:])
            wide *= 2
        if width > wide:
            keys = np.minimum(keys[: wide - width], keys[width - wide :])
        kept = keys[np.append(True, keys[1:] != keys[:-1])]
        hashes.append((kept >> np.uint64(32)).astype(np.uint32))
        places.append(at + (1 << 20) - 1 - (kept & np.uint64((1 << 20) - 1)).astype(np.int64))
    place = np.concatenate(places)
    new = np.append(True, place[1:] > np.maximum.accumulate(place)[:-1])
    return np.concatenate(hashes)[new], place[new].astype(np.int32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of hashes; two empty sets are alike."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    total = len(a) + len(b) - both
    return both / total if total else 1.0


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Result rows for texts in order; the last row is only the successor of the one before."""
    before = None
    for doc_id, text in rows:
        text = text or ""
        kept, places = winnow(text)
        if before:
            own_id, own, own_kept, own_places = before
            cut = len(own) - len(own) // 3
            edited = own[:cut] + text[: len(own) // 3]
            edited_kept = own_kept if edited == own else winnow(edited)[0]
            sha = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
            marks = [x.astype(">u4").tobytes().hex() for x in (own_kept, edited_kept)]
            yield own_id, len(own), sha, *marks, likeness(own_kept, edited_kept), likeness(own_kept, kept), own_places
        before = doc_id, text, kept, places


def with_successors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows dealt by ranges of the id and sorted downwards, each range followed by its successor's row.

    The text after the last in a range (the largest id of the next lower range, or of
    all for the lowest) is copied there with ``guest`` set: one row per range.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(order.alias("order"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = max(1, rows.rdd.getNumPartitions())
    cuts = np.unique(np.array(rows.stat.approxQuantile("order", [i / parts for i in range(1, parts)] or [0.5], 1e-4)))

    @F.pandas_udf("int")
    def part(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy().astype(float)))

    rows = rows.withColumn("part", part("order"))
    tops = sorted(tuple(r) for r in rows.groupBy("part").agg(F.max("order")).collect())
    spark = docs.sparkSession
    guests = spark.createDataFrame(
        [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)], "top long, host int"
    )  # one row per range
    return (
        rows.join(F.broadcast(guests), F.col("order") == F.col("top"), "left")
        .withColumn("copy", F.explode(F.array_compact(F.array(F.struct(F.lit(0).alias("guest"), F.col("part").alias("to")), F.when(F.col("host").isNotNull(), F.struct(F.lit(1).alias("guest"), F.col("host").alias("to")))))))
        .select("id", "order", "text", "copy.guest", "copy.to")
        .repartitionById(max(1, len(cuts) + 1), F.col("to"))
        .sortWithinPartitions("guest", F.desc("order"))
        .select("id", "text", "guest")
    )


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's fingerprint beside those of its successor and of an edited copy.

    The edited copy has the last third replaced by the beginning of the successor,
    the text with the next smaller id (for the smallest: the largest). Null texts
    count as empty, null ids sort below all others, and rows of equal id follow each
    other in any order. ``fingerprint`` holds eight hex digits per kept hash,
    ``positions`` where each stands.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in slices(batch, "text"):
                    for row in zip(*(part.column(c).to_pylist() for c in ("id", "text", "guest"))):
                        yield row[:2]
                        if row[2]:
                            return

        held = []
        for row in _compare(rows()):
            held.append(row)
            if len(held) == 500:
                yield as_batch(held)
                held = []
        for _ in batches:  # copies of the successor, if its id repeats
            pass
        yield as_batch(held)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.list_(pa.int32())]
    names = [c.split()[0] for c in _RESULT.split(",")]
    return with_successors(docs, id_column, text_column).mapInArrow(compared, _RESULT)


def fingerprints_at(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of all documents, compared with edited copies and successors."""
    return fingerprints(read_table(spark, folder, "documents"))
