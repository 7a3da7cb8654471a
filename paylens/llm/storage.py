"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from paylens.session import saved, scratch_path

__all__ = ["mapped", "saved", "shared_folder", "slices", "write_array"]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder, as a URI, that tasks can write files of their own format to."""
    path = scratch_path(spark, name)
    uri = path if "://" in path or path.startswith("file:") else f"file://{path}"
    files, inner = fs.FileSystem.from_uri(uri)
    files.create_dir(inner, recursive=True)
    return uri


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` in ``column`` (one row at least)."""
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + length > max_bytes:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < batch.num_rows:
        yield batch.slice(start)


def write_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write an array's bytes to ``folder``; returns the file's URI."""
    files, path = fs.FileSystem.from_uri(folder)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).view(np.uint8))
    return f"{folder}/{name}"


def mapped(uri: str, dtype: str | np.dtype) -> np.ndarray:
    """An array file as mapped memory, so that all workers of a machine share its pages.

    No file stays open, so a task can map as many as it likes. A file on mounted storage is
    mapped where it is. One in an object store is first fetched to a local file,
    which is unlinked at once and goes away with the mapping.
    """
    files, path = fs.FileSystem.from_uri(uri)
    if isinstance(files, fs.LocalFileSystem):
        return _memory(path, dtype)
    with tempfile.NamedTemporaryFile() as local, files.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            local.write(piece)
        local.flush()
        return _memory(local.name, dtype)


def _memory(path: str, dtype: str | np.dtype) -> np.ndarray:
    if not os.path.getsize(path):
        return np.empty(0, dtype)
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
