"""Token ids of a corpus in word-aligned binary files, and back.

Documents are dealt by ranges of their id and sorted, so the files hold one long
sequence of ids in ascending document order. A file is a run of Simple-8b blocks,
then where each block begins and which documents the file holds:

    blocks | block table: offset, packed words, words, ids (int64 each)
           | document table: document id, ids (int64 each) | blocks, documents, table offset, "S8BIDS01"

Tasks write files under names of their own and only report the finished ones, so a
repeated task leaves no double.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import simple8b
from paylens.llm.recurring import piece_encoder
from paylens.llm.storage import saved, shared_folder, slices
from paylens.sources.tables import read_table

MAGIC = b"S8BIDS01"
#: Stands for a null document id in the files.
NO_ID = -(1 << 63)
_READ_BLOCKS = 2048


class _Writer:
    """Writes ids to one file, block by block."""

    def __init__(self, folder: str):
        self.name = f"{uuid.uuid4().hex}.ids"
        files, path = fs.FileSystem.from_uri(folder)
        self._out = files.open_output_stream(f"{path}/{self.name}")
        self._rest, self._offset = np.empty(0, np.uint32), 0
        self._blocks: list[tuple[int, int, int, int]] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, ids: np.ndarray, last: bool = False) -> None:
        ids = np.concatenate([self._rest, ids])
        whole = len(ids) if last else len(ids) // simple8b.BLOCK * simple8b.BLOCK
        for words, packed, n in simple8b.pack(ids[:whole]):
            self._blocks.append((self._offset, packed, len(words), n))
            self._offset += self._out.write(words.astype("<u8").tobytes())
        self._rest = ids[whole:]

    def close(self) -> None:
        self.add(self._rest[:0], last=True)
        for table in (self._blocks, self.documents):
            self._out.write(np.array(table, "<i8").tobytes())
        self._out.write(np.array([len(self._blocks), len(self.documents), self._offset], "<i8").tobytes() + MAGIC)
        self._out.close()


def write_ids(docs: DataFrame, tokenizer_json: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts into files on shared storage; returns ``file, first_id, n_ids`` for each.

    Every text is followed by ``end_id``; null and empty texts consist of it alone.
    Null document ids come first; rows of equal id follow each other in any order.
    """
    folder = shared_folder(docs.sparkSession, "token-ids")
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id")
    rows = docs.select(key, F.col(text_column).alias("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, total = None, None, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                encode = encode or piece_encoder(tokenizer_json)
                writer = writer or _Writer(folder)
                coded = [ids + end for ids in encode(part.column("text").to_pylist())]
                writer.documents += zip(part.column("id").to_pylist(), (len(ids) // 4 for ids in coded))
                writer.add(np.frombuffer(b"".join(coded), "<u4"))
                total += sum(map(len, coded)) // 4
        if writer:
            writer.close()
            row = {"file": f"{folder}/{writer.name}", "first_id": writer.documents[0][0], "n_ids": total}
            yield pa.RecordBatch.from_pylist([row])

    parts = max(1, rows.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    return saved(ordered.mapInArrow(written, "file string, first_id long, n_ids long"), "token-id-files")


def read_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file with their ids, read a few blocks at a time."""
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as f:
        size = f.size()
        tail = f.read_at(32, size - 32)
        if tail[24:] != MAGIC:
            raise ValueError(f"{uri} is not a token-id file")
        n_blocks, n_docs, at = np.frombuffer(tail[:24], "<i8").tolist()
        tables = np.frombuffer(f.read_at(size - 32 - at, at), "<i8")
        blocks, docs = tables[: 4 * n_blocks].reshape(-1, 4), tables[4 * n_blocks :].reshape(n_docs, 2)
        held, ready, block = [], 0, 0
        for doc, n in docs.tolist():
            while ready < n:
                offset, packed, words, counts = blocks[block : block + _READ_BLOCKS].T
                raw = np.frombuffer(f.read_at(8 * int(words.sum()), int(offset[0])), "<u8")
                held.append(simple8b.unpack(raw, packed, words, counts).astype(np.uint32))
                ready, block = ready + len(held[-1]), block + _READ_BLOCKS
            if len(held) > 1:
                held = [np.concatenate(held)]
            yield None if doc == NO_ID else doc, held[0][:n] if n else np.empty(0, np.uint32)
            if n:
                held, ready = [held[0][n:]], ready - n


def read_ids(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` from written files; ``start`` counts the ids of all documents before it."""
    spark = files.sparkSession
    listed, start = [], 0
    for row in files.orderBy("first_id").collect():  # one row per file
        listed.append((len(listed), row.file, start))
        start += row.n_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for _, file, at in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for doc, ids in read_file(file):
                    rows.append((doc, at, ids.astype("<u4").tobytes()))
                    at, size = at + len(ids), size + len(ids)
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    table = spark.createDataFrame(listed, "no int, file string, start long").repartitionById(max(1, len(listed)), F.col("no"))
    return table.mapInArrow(documents, "doc_id long, start long, ids binary")


def encoded_documents_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token-id files and read back: place, number and CRC-32 of each one's ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        files = write_ids(read_table(spark, folder, "documents"), f.read())
    return read_ids(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
