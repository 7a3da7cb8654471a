"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

An anchor's positives are the best-scoring rows of its own label. Its hard negatives, for each
positive, are the best-scoring rows of other labels within a window of shares of the positive's
score. Both are found with the hyperplane tree (``hyperplane_tree``): all rows are stored leaf by leaf,
and every task compares its leaves with the anchors that may find something there, block by block.

Rows without an id, label or vector take no part; vectors shorter than the longest end in zeros. Rows that
share an id are kept apart, but none is a partner of another with its id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.hyperplane_tree import Tree
from paylens.llm.storage import mapped, saved, shared_folder, write_array
from paylens.sources.tables import read_table

#: Rows that the split points of the tree are chosen from.
SAMPLE = 2048
#: Rows that share a leaf, about; rows and anchors compared at a time; candidates held before the worst are dropped.
LEAF, ROWS, ANCHORS, HELD = 2048, 1 << 16, 256, 1 << 20
_LEAST, _MOST = -(1 << 62), 1 << 62


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    vectors = [np.frombuffer(v, "<i8") for v in column.to_pylist()]
    if all(len(v) == width for v in vectors):
        return np.stack(vectors) if vectors else np.empty((0, width), np.int64)
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of candidates (slot, score, id), the first ``k`` of each slot: higher scores first, then smaller ids."""
    slot, score, ids = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -score, slot))
    slot, score, ids = slot[order], score[order], ids[order]
    keep = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
    return slot[keep], score[keep], ids[keep]


class Search:
    """Finds, for stored queries with score windows, the best rows of the same or of other labels."""

    def __init__(self, rows: DataFrame, leaf_rows: int = LEAF):
        """``rows``: id, label, vector (an array of whole numbers) and any others, which are kept."""

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = [np.array(v, "<i8") for v in batch.column("vector").to_pylist()]
                squares = pa.array([int(v @ v) for v in vectors], pa.int64())
                yield batch.drop_columns("vector").append_column("vector", pa.array([v.tobytes() for v in vectors], pa.binary())).append_column("square", squares)

        known = rows.where("id is not null and label is not null and vector is not null")
        kept = known.drop("vector")
        schema = kept.withColumns({"vector": F.lit(b""), "square": F.lit(0).cast("long")}).schema
        stored = saved(known.select(*kept.columns, "vector").mapInArrow(packed, schema), "vectors")
        total = stored.agg(F.count("*").alias("n"), F.max("square").alias("square"), F.max(F.length("vector")).alias("width")).first()
        self.width, self.n = (total.width or 0) // 8, total.n
        width = self.width
        self.sample = stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "vector").toArrow()
        sample = _matrix(self.sample.column("vector"), width)
        tree = Tree(sample, total.square or 0, len(sample) * leaf_rows // max(1, total.n))
        self.exact = np.float64 if (total.square or 0) < 1 << 53 else np.int64  # sums of products stay below the square

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.widen(_matrix(batch.column("vector"), width))
            for number, node in enumerate(tree.nodes):
                at = np.flatnonzero(np.isfinite(node.near))
                columns = [pa.array(np.full(len(at), number, np.int32)), pa.array(at), pa.array(node.near.flat[at]), pa.array(node.far.flat[at])]
                yield pa.RecordBatch.from_arrays(columns, ["node", "cell", "near", "far"])

        found = stored.mapInArrow(ranges, "node int, cell long, near double, far double").groupBy("node", "cell")
        for r in found.agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():  # bounded by the sample
            tree.nodes[r.node].near.flat[r.cell], tree.nodes[r.node].far.flat[r.cell] = r.near, r.far
        self.tree = tree

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("vector"), width))))

        leaves = stored.mapInArrow(placed, stored.withColumn("leaf", F.lit(0)).schema)
        parts = max(1, total.n // ROWS, min(stored.sparkSession.sparkContext.defaultParallelism, total.n // leaf_rows))
        # Dealt by id within a leaf, so that a leaf of many equal vectors is shared out too.
        self.rows = saved(leaves.repartitionByRange(parts, "leaf", F.xxhash64("id")).sortWithinPartitions("leaf"), "vectors-by-leaf")

    def stored_queries(self, queries: DataFrame, windows: int, k: int, same: bool) -> list[str]:
        """Write queries (key, id, label, vector, low, high) as files; ``low`` and ``high`` list the bounds of each window.

        A window whose ``k`` best rows in the sample are known need not look below them.
        """
        folder = shared_folder(queries.sparkSession, "queries")
        width, kind, exact = self.width, self._query_type(windows), self.exact
        ids, labels = (self.sample.column(c).to_numpy() for c in ("id", "label"))
        vectors = _matrix(self.sample.column("vector"), width).astype(exact)

        def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = []
            for batch in batches:
                out = np.zeros(batch.num_rows, kind)
                for c in ("key", "id", "label"):
                    out[c] = batch.column(c).to_numpy()
                out["vector"] = _matrix(batch.column("vector"), width)
                out["low"], out["high"] = _MOST, _LEAST
                for c in ("low", "high"):
                    for row, bounds in enumerate(batch.column(c).to_pylist()):
                        out[c][row, : len(bounds)] = bounds
                for a in range(0, len(out), ANCHORS):
                    some = out[a : a + ANCHORS]
                    scores = (some["vector"].astype(exact) @ vectors.T).astype(np.int64)
                    partner = ((some["label"][:, None] == labels) == same) & (some["id"][:, None] != ids)
                    for w in range(windows if len(ids) >= k else 0):
                        within = partner & (scores >= some["low"][:, w, None]) & (scores <= some["high"][:, w, None])
                        kth = np.partition(np.where(within, scores, _LEAST), -k, axis=1)[:, -k]
                        some["low"][:, w] = np.maximum(some["low"][:, w], kth)
                held.append(out)
            if held:
                yield pa.RecordBatch.from_pydict({"file": [write_array(folder, uuid.uuid4().hex, np.concatenate(held))]})

        parts = max(1, queries.count() // ROWS)
        return [r.file for r in saved(queries.repartition(parts).mapInArrow(written, "file string"), "query-files").collect()]  # one row per file

    def _query_type(self, windows: int) -> np.dtype:
        bounds = ("<i8", (windows,))
        return np.dtype([("key", "<i8"), ("id", "<i8"), ("label", "<i8"), ("vector", "<i8", (self.width,)), ("low", *bounds), ("high", *bounds)])

    def best(self, files: list[str], windows: int, k: int, same: bool) -> DataFrame:
        """``key, window, rank, score, id``: the first ``k`` rows for every window of the stored queries."""
        tree, width, exact, kind = self.tree, self.width, self.exact, self._query_type(windows)

        def compared(queries: np.ndarray, leaves: list, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
            low, high = queries["low"].copy(), queries["high"]
            of, asked = queries["label"], queries["vector"].astype(exact)
            reach = tree.reached(queries["vector"], low.min(axis=1), high.max(axis=1))
            found, size = [(np.empty(0, np.int64),) * 3], 0
            for leaf, begin, end in leaves:
                rows = np.flatnonzero(reach[:, leaf])
                if not len(rows):
                    continue
                scores = (asked[rows] @ vectors[begin:end].T).astype(np.int64)
                wanted = (scores >= low[rows].min(axis=1)[:, None]) & (scores <= high[rows].max(axis=1)[:, None])
                q, x = np.nonzero(wanted)
                score, q, x = scores[q, x], rows[q], x + begin
                right = ((of[q] == labels[x]) == same) & (queries["id"][q] != ids[x])
                score, q, x = score[right], q[right], x[right]
                for w in range(windows):
                    inside = (score >= low[q, w]) & (score <= high[q, w])
                    found.append((q[inside] * windows + w, score[inside], ids[x[inside]]))
                    size += len(found[-1][0])
                if size > HELD:
                    found = [_best(found, k)]
                    slot, last = np.unique(found[0][0][::-1], return_index=True)
                    worst, full = found[0][1][::-1][last], np.bincount(found[0][0], minlength=low.size)[slot] >= k
                    low.flat[slot[full]] = np.maximum(low.flat[slot[full]], worst[full])
                    size = len(found[0][0])
            return _best(found, k)

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _gathered(batches):
                leaf, ids, labels = (table.column(c).to_numpy() for c in ("leaf", "id", "label"))
                vectors = _matrix(table.column("vector"), width).astype(exact)
                begins = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])).tolist()
                # Long leaves are compared in pieces.
                leaves = [(int(leaf[a]), x, min(x + 8192, b)) for a, b in zip(begins, [*begins[1:], len(leaf)]) for x in range(a, b, 8192)]
                for file in files:
                    queries = mapped(file, kind)
                    for a in range(0, len(queries), ANCHORS):
                        some = queries[a : a + ANCHORS]
                        slot, score, partner = compared(some, leaves, ids, labels, vectors)
                        columns = [some["key"][slot // windows], (slot % windows).astype(np.int32), score, partner]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "window", "score", "id"])

        found = self.rows.select("leaf", "id", "label", "vector").mapInArrow(searched, "key long, window int, score long, id long")
        rank = F.row_number().over(Window.partitionBy("key", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to about ``ROWS`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, leaf_rows: int = LEAF
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has id, label and vector, an array of whole numbers; ``is_anchor`` is a condition on them. A negative's
    score is from ``low`` to ``high`` hundredths of its positive's score. Equal scores go by id.
    """
    search = Search(rows.select("id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("anchor")), leaf_rows)
    anchors = saved(search.rows.where("anchor").select(F.monotonically_increasing_id().alias("key"), "id", "label", "vector"), "anchors")
    everything = anchors.withColumns({"low": F.array(F.lit(_LEAST)), "high": F.array(F.lit(_MOST))})
    files = search.stored_queries(everything, 1, positives, same=True)
    found = saved(search.best(files, 1, positives, same=True).select("key", "rank", "id", "score"), "positives")

    # Whole numbers: the least score of at least the lower share, and the greatest of at most the upper one.
    least = -F.floor(-F.col("score").cast("decimal(20,0)") * low / 100)
    most = F.floor(F.col("score").cast("decimal(20,0)") * high / 100)
    bounds = F.struct("rank", least.cast("long").alias("low"), most.cast("long").alias("high"))
    listed = found.groupBy("key").agg(F.sort_array(F.collect_list(bounds)).alias("w"))
    windows = anchors.join(listed, "key").select("key", "id", "label", "vector", "w.low", "w.high")
    files = search.stored_queries(windows, positives, negatives, same=False)
    best = search.best(files, positives, negatives, same=False)
    positive = found.select("key", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        best.join(positive, ["key", "window"])
        .join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )


def hard_negatives_at(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, among all of them.

    Components are taken in steps of 1/256. Every seventh row is relabelled, so that
    labels do not follow the vectors alone.
    """
    x = F.col("embedding")
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").where(x.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"), F.transform(x, lambda c: F.floor(c.cast("double") * 256)).alias("vector")
    )
    return hard_negatives(rows, F.col("id") % 100 == 0)
