"""SimHash near-duplicates: fingerprints, and links between those a few bits apart.

Candidates come from the generalised pigeonhole principle. The 64 bits are dealt
into parts, correlated bits together. If part ``i`` is searched up to ``t_i``
differing bits and the ``t_i`` sum to ``max_bits - parts + 1``, every pair within
``max_bits`` meets in at least one part. A dynamic programme picks the unequal
``t_i`` with the fewest expected candidates, from bit statistics of all
fingerprints; the number of parts is chosen the same way. Fingerprints meet under
a key made of a part's bits with ``t_i`` of them blanked, and are then compared.

Pairs are compared inside tasks in blocks of bounded size and leave them as a
spanning forest, at most one link per fingerprint and block, so a dense group of
near copies costs no quadratic output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import components
from paylens.llm.storage import saved, slices
from paylens.sources.tables import read_table

BITS = 64
#: Fingerprints compared with each other in one block; larger groups are cut into pairs of blocks.
BLOCK = 16_384
#: What it costs to make and shuffle one key, in comparisons.
KEY_COST = 600


def fingerprint(text: str | None, width: int = 4) -> np.uint64:
    """Majority bits of the XXH64 (seed 42) of all ``width``-word shingles.

    Words are split at space and 0x09-0x0D, with A-Z lower-cased. A text of fewer
    words is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.uint64(0)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, n, 1 << 15):
        raw = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[at : at + (1 << 15)], ends[at : at + (1 << 15)])])
        ones += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > n).view(">u8")[0].astype(np.uint64)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4) -> DataFrame:
    """``id, fp`` for every row: the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = np.array([fingerprint(t, width) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(hashed, "id long, fp long")


def _bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how many have bits i and j both set."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column("fp").to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 1 << 16):
                part = np.ascontiguousarray(values[at : at + (1 << 16)]).view(np.uint64)
                bits = ((part[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
                total += bits.T @ bits
                n += len(part)
        i, j = np.indices(total.shape)
        cells = [np.append(i.ravel(), -1), np.append(j.ravel(), -1), np.append(total.ravel(), n).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["i", "j", "n"])

    cells = fps.mapInArrow(together, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    out, n = np.zeros((BITS, BITS)), 0
    for c in cells:
        if c.i < 0:
            n = c.n
        else:
            out[c.i, c.j] = c.n
    return n, out


def _parts(correlation: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into ``m`` parts of near equal size, each grown by its most correlated bit."""
    left, out = set(range(BITS)), []
    for k in range(m):
        seed = max(left, key=lambda b: (sum(correlation[b, x] for x in left), -b))
        part = [seed]
        left.remove(seed)
        while len(part) < (BITS + k) // m and left:
            best = max(left, key=lambda b: (correlation[b, part].sum(), -b))
            part.append(best)
            left.remove(best)
        out.append(part)
    out[-1] += sorted(left)
    return out


def plan_parts(n: int, together: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with the differing bits it is searched for; parts not searched are left out."""
    n = max(n, 1)  # keys must have a cost in an empty table too
    p = np.diag(together) / n
    spread = np.sqrt(np.clip(p * (1 - p), 1e-9, None))
    correlation = np.abs(together / n - np.outer(p, p)) / np.outer(spread, spread)
    best: tuple[float, list] = (math.inf, [])
    for m in range(1, max_bits + 2):
        total = max_bits - m + 1
        costs = []
        for part in (parts := _parts(correlation, m)):
            apart = np.array([1.0])  # chance of 0, 1, ... differing bits in this part
            for b in part:
                d = 2 * p[b] * (1 - p[b])
                apart = np.convolve(apart, [1 - d, d])
            costs.append([0.0] + [n * n / 2 * apart[: t + 1].sum() + KEY_COST * n * math.comb(len(part), t) for t in range(min(max_bits, len(part)) + 1)])
        # chosen[s]: cheapest thresholds of the parts so far that sum to s; -1 leaves a part out.
        chosen: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            chosen = {
                s: min((chosen[s - t][0] + c, chosen[s - t][1] + [t]) for t, c in enumerate(cost, -1) if s - t in chosen)
                for s in {a + t for a in chosen for t in range(-1, len(cost) - 1)}
            }
        if total in chosen and chosen[total][0] < best[0]:
            best = (chosen[total][0], [(part, t) for part, t in zip(parts, chosen[total][1]) if t >= 0])
    return best[1]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each node to the smallest node of its component, for links a-b."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = new


def _close_pairs(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``groups``, as a spanning forest."""
    ends = np.searchsorted(groups, groups, "right")
    a, b, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    at, lag = np.arange(len(fps)), 1
    bits = fps.view(np.uint64)
    while len(at := at[at + lag < ends[at]]):
        hit = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= max_bits]
        a.append(fps[hit])
        b.append(fps[hit + lag])
        held += len(hit)
        if held > 4_000_000:
            x, y = _forest(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], len(x)
        lag += 1
    return _forest(np.concatenate(a), np.concatenate(b))


def link(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """``u, v``: links between distinct fingerprints ``fp`` at most ``max_bits`` apart, as spanning forests.

    Two fingerprints within ``max_bits`` are always in one component of the result.
    """
    n, together = _bit_statistics(fps)
    keys = []
    for number, (part, t) in enumerate(plan_parts(n, together, max_bits)):
        for blanked in combinations(part, t):
            mask = sum(1 << b for b in part if b not in blanked)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.xxhash64(F.lit(number), F.lit(signed), F.col("fp").bitwiseAND(F.lit(signed))))
    if not keys:
        return fps.select(F.col("fp").alias("u"), F.col("fp").alias("v")).where("false")
    probes = fps.select("fp", F.explode(F.array(*keys)).alias("key"))
    met = probes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        probes.join(met, "key")
        .select("fp", "key", F.pmod(F.xxhash64("fp"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "fp")
        .repartition("block")
        .sortWithinPartitions("block", "fp")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2

        def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            u, v = _close_pairs(groups, values, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        for batch in batches:
            held = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole > 100_000:  # the last block may go on in the next batch
                yield links(held[0][:whole], held[1][:whole])
                held = [h[whole:] for h in held]
        yield links(*held)

    return dealt.mapInArrow(compared, "u long, v long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the row's own id included; null texts count as empty, and
    texts without words are linked like any other by their fingerprint 0. Rows
    with a null id keep it and take part through their fingerprint.
    """
    rows = saved(fingerprints(docs, id_column, text_column, width), "fingerprints")
    smallest = saved(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(link(smallest.select("fp"), max_bits), "u", "v")
    grouped = smallest.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    grouped = saved(grouped, "fingerprint-roots")
    lowest = saved(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    named = saved(grouped.join(lowest, "root").select("fp", "component_id"), "fingerprint-components")
    return rows.join(named, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
