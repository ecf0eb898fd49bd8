"""What Python tasks have in common: Arrow batches, running results, and binary files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from io import BytesIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from spokelake.shipping import Batches

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def batch_of(rows: Sequence[tuple], columns: str) -> pa.RecordBatch:
    """Some tuples as a batch whose plain columns are given in DDL."""
    fields = [column.split() for column in columns.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in fields])
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def value_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and where each starts; then their end."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    bounds = bounds[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary for each stretch of ``values`` between two ``bounds``, without copying them."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def as_one_list(values: pa.Array) -> pa.Array:
    """A column of one row, which lists all of ``values``."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def stretches(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive values that together take at most ``limit``. A larger value is alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, last)
        first = last


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 2**20
) -> Batches:
    """``batches`` cut to about ``limit`` bytes of ``column``, which bounds a task's memory."""
    for batch in batches:
        for rows in stretches(value_bytes(batch[column])[1], limit):
            yield batch[rows]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def keep_best(found: list[np.ndarray], k: int, kth: np.ndarray) -> np.ndarray:
    """Of rows of query number, id and score, each query's best ``k``; ties go to the smaller id.

    Raises ``kth``, the score to beat, for the queries that have as many.
    """
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 1], ~rows[:, 2], rows[:, 0]))]
    rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
    kth[rows[rank == k - 1, 0]] = rows[rank == k - 1, 2]
    return rows[rank < k]


class LinkForest:
    """What must be kept of the links among some nodes, each of which stands for some copies."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._leaders = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at these places. No pair may be added twice."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        leaders = self._leaders
        while (is_apart := leaders[left] != leaders[right]).any():
            left = leaders[left[is_apart]]
            right = leaders[right[is_apart]]
            np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
            while (leaders != leaders[leaders]).any():
                leaders[:] = leaders[leaders]

    def edges(self) -> pa.RecordBatch:
        """Each linked node ``src``, the smallest ``dst`` that it reaches, and its ``links``."""
        smallest = self._nodes.copy()
        np.minimum.at(smallest, self._leaders, self._nodes)
        edges = {
            "src": self._nodes,
            "dst": smallest[self._leaders],
            "links": self._links,
        }
        return pa.record_batch(edges).filter(self._links > 0)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that a path's scheme names. One that pyarrow can't reach is an error."""
    scheme = urlsplit(path).scheme
    rest = path[len(scheme) + 1 :] if scheme else path
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority = "" if rest.startswith("//") else "//"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{rest}"
    )


def open_file(path: str) -> pa.NativeFile:
    """A file on shared storage, opened inside a task for reading at any offset."""
    file_system, location = _locate(path)
    return file_system.open_input_file(location)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only when complete, so that a task can be run again."""
    file_system, location = _locate(path)
    folder, name = posixpath.split(location)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(draft, location)


def store_arrays(path: str, *arrays: np.ndarray) -> None:
    """Write an index that many later tasks will read, so that no shuffle has to copy it to each."""
    packed = BytesIO()
    np.savez(packed, *arrays)
    with new_file(path) as file:
        file.write(packed.getbuffer())


def load_arrays(path: str) -> list[np.ndarray]:
    with open_file(path) as file:
        return list(np.load(BytesIO(file.read())).values())
