"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that one can be
read by its offset. The index lists every capture under its URL key, the host's labels
reversed so that a site's pages stand together. Keys are sorted over the whole table
and stored in compressed blocks; a sparse directory at the end of each index file
names the first key of every block. A look-up searches the directories by
bisection, reads only the blocks that can hold the key, and then the records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import saved, shared_folder, slices
from paylens.sources.tables import read_table

#: Captures in a block of the index.
BLOCK = 1000
#: Bytes of records that a task reads, as long as there are no more than ``READERS`` tasks.
READ_BYTES = 8 << 20
READERS = 50_000
_TAIL = "<QQ"
_CAPTURE = "key string, page long, file string, offset long, length long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | Column) -> Column:
    """Sort key of a URL: reversed host, ``)``, path and query. Scheme, user, port and fragment don't count.

    ``https://blog.example.com/a?b#c`` gives ``com,example,blog)/a?b``; null gives an empty key.
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
    host, rest = (F.regexp_extract(url, pattern, i) for i in (1, 2))
    key = F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), rest)
    return F.when(url == "", url).otherwise(key)


def _roles(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with ``first``: the smallest id among equal payloads, null for payloads that have no copy."""
    copies = pages.where(F.octet_length("html") >= min_bytes).groupBy("sha1")
    copies = copies.agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read back from storage, the small side leaves adaptive execution free to split a frequent payload.
    return pages.join(saved(copies, "payload-copies"), "sha1", "left")


def _record(page: int | None, url: str | None, html: bytes, sha1: str, first: int | None, date: str) -> bytes:
    revisit = first is not None and first != page
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    body = http if revisit else http + html
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{first}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode("utf-8", "replace")
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page to shared storage; returns a table of captures: ``key, page, file, offset, length``.

    Of equal payloads of ``min_bytes`` or more the one with the smallest id is stored
    and the others are revisits of it. A null page counts as empty. Rows that share the
    smallest id, or have no id among copies that all have none, are stored each.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, uri = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        files, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for part in slices(batch, "html"):
                out = out or files.open_output_stream(path, compression=None)  # records are compressed already
                found = []
                for key, *page in zip(*(part.column(c).to_pylist() for c in ("key", "page", "url", "html", "sha1", "first"))):
                    page[2] = page[2].encode("utf-8", "replace")
                    record = _record(*page, date)
                    out.write(record)
                    found.append({"key": key, "page": page[0], "file": uri, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(found, schema=schema)
        if out:
            out.close()

    schema = pa.schema([("key", pa.string()), ("page", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    return saved(_roles(rows, min_bytes).withColumn("key", url_key("url")).mapInArrow(written, _CAPTURE), "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Sort the captures into index files; returns ``file, first_key, last_key`` for each."""
    folder = shared_folder(captures.sparkSession, "capture-index")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, directory, held, last = None, 0, [], [], None
        uri = f"{folder}/{uuid.uuid4().hex}.idx"

        def store(lines: list[tuple]) -> int:
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], offset, len(packed)))
            return out.write(packed)

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if held and not out:
                files, path = fs.FileSystem.from_uri(uri)
                out = files.open_output_stream(path)
            while len(held) >= BLOCK:
                last = held[BLOCK - 1][0]
                offset += store(held[:BLOCK])
                held = held[BLOCK:]
        if held:
            last = held[-1][0]
            offset += store(held)
        if out:
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + struct.pack(_TAIL, offset, len(packed)))
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": uri, "first_key": directory[0][0], "last_key": last}])

    parts = max(1, captures.rdd.getNumPartitions())
    ordered = captures.repartitionByRange(parts, "key", "page", "file", "offset").sortWithinPartitions("key", "page", "file", "offset")
    return saved(ordered.mapInArrow(written, "file string, first_key string, last_key string"), "capture-index-files")


@lru_cache(maxsize=64)
def _directory(uri: str) -> list[tuple[str, int, int]]:
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as f:
        size = struct.calcsize(_TAIL)
        offset, length = struct.unpack(_TAIL, f.read_at(size, f.size() - size))
        return json.loads(zlib.decompress(f.read_at(length, offset)))


def look_up(index: DataFrame, urls: DataFrame, url_column: str = "url") -> DataFrame:
    """All captures of the given URLs: ``key, page, file, offset, length``. Null URLs find captures without one."""
    shards = [tuple(r) for r in index.orderBy("first_key", "last_key").select("file", "first_key", "last_key").collect()]  # one row per file
    firsts, lasts = [s[1] for s in shards], [s[2] for s in shards]

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that can hold each key; a frequent key may fill many."""
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                for file, _, _ in shards[bisect_left(lasts, key) : bisect_right(firsts, key)]:
                    directory = _directory(file)
                    begin = max(0, bisect_left(directory, key, key=lambda b: b[0]) - 1)
                    for _, offset, length in directory[begin : bisect_right(directory, key, key=lambda b: b[0])]:
                        found.append((key, file, offset, length))
            columns = list(zip(*found)) or [()] * 4
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "file", "offset", "length"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each block once and pick the captures of the wanted keys."""
        at, lines = None, {}
        for batch in batches:
            found = []
            for key, file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (file, offset):
                    at, lines = (file, offset), {}
                    files, path = fs.FileSystem.from_uri(file)
                    with files.open_input_file(path) as f:
                        for line in zlib.decompress(f.read_at(length, offset)).split(b"\n"):
                            capture = json.loads(line)
                            lines.setdefault(capture[0], []).append(capture)
                found += lines.get(key, ())
            columns = list(zip(*found)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "page", "file", "offset", "length"])

    keys = urls.select(url_key(url_column).alias("key")).distinct()
    blocks = keys.mapInArrow(located, "key string, file string, offset long, length long")
    blocks = blocks.repartition("file", "offset").sortWithinPartitions("file", "offset")
    return blocks.mapInArrow(listed, _CAPTURE)


def _parsed(record: bytes) -> tuple:
    head, _, body = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, refers = (re.search(r"-?\d+|$", fields.get(f, ""))[0] for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return int(page) if page else None, size, digest, fields["WARC-Type"], int(refers) if refers else None


def read_records(captures: DataFrame) -> DataFrame:
    """Read records by their offsets, those of a file in order; checks the stored payloads against their digests.

    Tasks share the records by the bytes to read, so their number grows with the archives and not
    with the much smaller list of captures.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in _RECORD.split(",")]
        uri, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != uri:
                    if source:
                        source.close()
                    files, path = fs.FileSystem.from_uri(file)
                    uri, source = file, files.open_input_file(path)
                rows.append(_parsed(source.read_at(length, offset)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    wanted = saved(captures.select("file", "offset", "length"), "wanted-records")
    size = wanted.agg(F.sum("length")).first()[0] or 0
    stretch = max(READ_BYTES, size // READERS)
    run = F.floor(F.col("offset") * 8 / stretch)  # several per task, so that tasks are alike
    ordered = wanted.repartition(1 + size // stretch, F.col("file"), run).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, _RECORD)


def archived_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and index all pages, then find and read every page's record by its URL."""
    pages = read_table(spark, folder, "pages")
    index = write_index(write_archives(pages))
    return read_records(look_up(index, pages))
