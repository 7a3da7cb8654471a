"""Byte-level BPE encoding and decoding of texts of any length.

The split pattern has no look-behind, so wherever a space stands between two other
characters every way of splitting has a boundary: splits begun at different
places resynchronise there. Long texts are cut into chunks, each reaching over its
end to the next such place; the chunks are then encoded in parallel and stitched.
Within a chunk the same places give short pieces that recur a lot, and
each distinct piece is encoded once per worker. Decoding joins the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import slices
from paylens.sources.tables import read_table

#: How texts are split before merging; the pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
#: Distinct pieces a worker remembers.
REMEMBERED = 600_000

# Unicode white space, as \s means it in the split pattern.
_WHITE = "\t-\r \x85\xa0  -     　"
_CUTS = re.compile(f"(?<![{_WHITE}]) | (?=[^{_WHITE}])")
#: A letter before a comma or full stop, where ``PATTERN`` always splits; the mark stands for a cut without a space.
_SIGN = "([A-Za-zÀ-ÖØ-öø-ɏ])([,.])"
_MARK = "\0"
_RESYNC = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")


class _Memory:
    """Ids of pieces seen before. When it is full, those that did not come up again are forgotten."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], lines: bool):
        """With ``lines``, a piece that begins with a line feed or the mark was cut there and not at a space."""
        self._encode, self._lines = encode, lines
        self._known: dict[str, bytes] = {}
        self._once: set[str] = set()

    def _learn(self, new: list[str]) -> list[bytes]:
        ids = self._encode([p.lstrip(_MARK) if self._lines and p[0] in f"\n{_MARK}" else " " + p for p in new])
        self._known.update(zip(new, ids))
        self._once.update(new)
        return ids

    def joined(self, split: pa.ListArray) -> list[bytes | None]:
        """The ids of texts given as pieces; None for a text whose pieces have blanks at their edges, if cut at ``lines``.

        Only distinct pieces become Python strings; the ids of all pieces are put together by Arrow.
        """
        if len(self._known) > REMEMBERED:
            self._known = {p: ids for p, ids in self._known.items() if p not in self._once}
            self._once = set(self._known)
        begins = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False)
        at = coded.indices.to_numpy().copy()
        ids = np.empty(len(pieces) + len(split), object)  # of distinct pieces, then of each text's first
        ids[: len(pieces)] = list(map(self._known.get, pieces))
        self._once.difference_update(pieces)
        new = np.equal(ids[: len(pieces)], None)

        fine = np.ones(len(split), bool)
        if self._lines:  # pieces with blanks at their edges are never learnt, so always among the new ones
            edged = np.zeros(len(pieces), bool)
            edged[new] = [not (word := p.lstrip("\n")) or word.strip() != word for p in pieces[new]]
            fine = ~np.logical_or.reduceat(edged[at], begins[:-1])
        first = at[begins[:-1]]
        at[begins[:-1]] = len(pieces) + np.arange(len(split))
        needed = np.zeros(len(ids), bool)
        needed[at if fine.all() else at[np.repeat(fine, np.diff(begins))]] = True
        new = np.flatnonzero(needed[: len(pieces)] & new)
        ids[new] = self._learn(pieces[new].tolist())
        ids[len(pieces) :][fine] = self._encode(pieces[first[fine]].tolist())

        found = pa.array(ids, pa.large_binary()).take(pa.array(at))
        ends = np.frombuffer(found.buffers()[1], np.int64)[begins].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], fine.tolist())]


class PieceEncoder:
    """Encodes texts by way of their recurring pieces; ids come as little-endian uint32 bytes.

    Pieces after the first begin with the space or the line feeds they were cut at. Where other blanks
    stand together only some are places to cut; such texts are cut with more care, and their pieces kept apart.
    With ``signs``, for encoders that split by ``PATTERN``, words are also cut from a comma or full stop after them.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], signs: bool = False):
        self._signs = signs
        self._plain, self._careful = _Memory(encode, True), _Memory(encode, False)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        collects = gc.isenabled()
        gc.disable()  # among the many short-lived pieces it would look for cycles that cannot be there
        try:
            return self._encoded(texts) if texts else []
        finally:
            if collects:
                gc.enable()

    def _encoded(self, texts: list[str | None]) -> list[bytes]:
        spaced = pa.array([t or "" for t in texts], pa.large_string())
        spaced = pc.replace_substring(spaced, _MARK, "  ")  # texts that hold the mark themselves are cut with care
        if self._signs:
            spaced = pc.replace_substring_regex(spaced, _SIGN, f"\\1 {_MARK}\\2")
        spaced = pc.replace_substring(spaced, "\n", " \n")
        out = self._plain.joined(pc.split_pattern(pc.replace_substring(spaced, "\n \n", "\n\n"), " "))
        left = [row for row, ids in enumerate(out) if ids is None]
        if left:
            split = pa.array([_CUTS.split(texts[row] or "") for row in left], pa.list_(pa.large_string()))
            for row, ids in zip(left, self._careful.joined(split)):
                out[row] = ids
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _ranked(ranks: dict[bytes, int]) -> PieceEncoder:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = encoding.encode_ordinary
    return PieceEncoder(lambda texts: [np.array(encode(t), "<u4").tobytes() for t in texts], signs=True)


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """Cut a text into chunks of ``size`` or more that can be encoded apart."""
    out, at = [], 0
    while meet := _RESYNC.search(text, at + size) if at + size < len(text) else None:
        out.append(text[at : meet.start()])
        at = meet.start()
    return [*out, text[at:]]


def _encoded(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``rows`` with ``text`` replaced by ``ids``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ranked(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = pa.array(encoder(part.column("text").to_pylist()), pa.binary())
                yield part.drop_columns("text").append_column("ids", ids)

    return rows.mapInArrow(encoded, rows.drop("text").withColumn("ids", F.lit(b"")).schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row, the ids as little-endian uint32 bytes.

    Null texts count as empty and have no ids. Rows of equal or null id are kept apart.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    short = _encoded(rows.where(F.length("text") <= CHUNK), ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                for no, chunk in enumerate(chunks(text)):
                    yield pa.RecordBatch.from_pylist([{"key": key, "doc_id": doc, "no": no, "text": chunk}], schema=cells)

    cells = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("no", pa.int32()), ("text", pa.string())])
    long = rows.where(F.length("text") > CHUNK).select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    pieces = long.mapInArrow(cut, "key long, doc_id long, no int, text string").repartition("key", "no")
    stitched = _encoded(pieces, ranks).groupBy("key", "doc_id").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    return short.unionByName(stitched.select("doc_id", joined.alias("ids")))


def decode(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``coded`` with ``ids`` replaced by ``raw``, the bytes they stand for; null ids give null."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    schema = coded.drop("ids").withColumn("raw", F.lit(b"")).schema

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = tokens.__getitem__
        for batch in batches:
            for part in slices(batch, "ids"):
                raw = [None if x is None else b"".join(map(lookup, np.frombuffer(x, "<u4").tolist())) for x in part.column("ids").to_pylist()]
                yield part.drop_columns("ids").append_column("raw", pa.array(raw, pa.binary()))

    return coded.mapInArrow(joined, schema)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text: number of ids, and SHA-256 of the ids and of the decoded bytes."""
    coded = encode(docs, ranks, id_column, text_column)
    coded = coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(coded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("raw", 256).alias("decoded_sha256"))


def round_trip_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of all documents through the multilingual byte-level vocabulary."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return round_trip(read_table(spark, folder, "documents"), ranks)
