"""Split JSON files of any size into their values, using multiple tasks per file.

A chunk from the middle of a file does not know its nesting depth or whether it starts inside a
string. Each chunk therefore reports its quote parity and its depth change for both cases. A prefix
scan over these summaries gives the parser state at the start of every chunk, after which all chunks
are split independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize

FILE_ID = "xxhash64(_metadata.file_path) AS file"

_DEPTH_DELTAS = np.zeros(256, np.int64)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'"[]{},'))

_CHUNK_COLUMNS = """
    file bigint, block bigint, step bigint, data binary, bytes bigint, quotes bigint,
    rise_from_outside bigint, rise_from_inside bigint"""
_CUT_COLUMNS = "chunk bigint, place bigint, opened bigint, text binary, cut binary"
_IS_INNER_COMMA = "place > 0 AND cut = binary(',')"


class SplitRows(NamedTuple):
    """The rows of the split files, as two DataFrames with the same schema."""

    seams: DataFrame
    """Rows at a chunk boundary or before a bracket. A small set, materialized separately."""
    inner: DataFrame
    """All remaining rows: complete items terminated by a comma."""


def read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as text fragments, using the comma as the line separator.

    Splitting at commas never breaks a multi-byte character or an escape sequence, and does not
    depend on how the file is formatted.
    """
    fragments = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
    return fragments.selectExpr(
        FILE_ID, "_metadata.file_block_start AS block", "binary(value) AS fragment"
    )


def split_json_values(fragments: DataFrame, chunk_bytes: int) -> SplitRows:
    """Split each file at the brackets and commas of the containers in its top-level value.

    Each row holds the ``text`` up to a delimiter (``cut``), or up to the end of its ``chunk``, in
    which case ``cut`` is empty. ``piece`` is the delimiter's index within the ``file``, so all rows
    of a value that spans chunks share it; this only affects ``at_edge`` rows. ``container`` counts
    the opening delimiters before the row. A comma is appended to every fragment, so a file's last
    row ends in one. ``chunk_end`` is the byte offset of the end of the chunk within the file.
    """
    file_window = Window.partitionBy("file").orderBy("block", "step")

    def sum_preceding(value: Column | str) -> Column:
        """Sum ``value`` over the file's preceding chunks, each of which is one narrow row."""
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    def summarize_chunks(batches: Batches) -> Batches:
        steps = count()
        for batch in batches:
            if rows := [
                _summarize_chunk(*chunk, next(steps))
                for chunk in _iter_chunks(batch, chunk_bytes)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    def split_chunks(batches: Batches) -> Batches:
        return (
            _cut(**row.as_py()) for batch in batches for row in batch.to_struct_array()
        )

    summaries = map_batches(fragments, summarize_chunks, _CHUNK_COLUMNS)
    chunks = materialize(summaries.withColumn("chunk", F.monotonically_increasing_id()))
    quote_states = chunks.drop("data").withColumn(
        "in_string", sum_preceding("quotes") % 2 == 1
    )
    depth = sum_preceding(
        F.expr("if(in_string, rise_from_inside, rise_from_outside)")
    ).alias("depth")
    start_states = LookupTable.of(
        quote_states.select(
            "chunk", "file", "block", "step", "bytes", "in_string", depth
        )
    )
    chunks_with_state = start_states.join(
        chunks.select("chunk", "data"), "chunk", "inner"
    )
    split_input = chunks_with_state.select("chunk", "data", "in_string", "depth")
    segments = materialize(map_batches(split_input, split_chunks, _CUT_COLUMNS))
    boundary_rows = materialize(segments.filter(f"NOT ({_IS_INNER_COMMA})"))

    chunk_totals = start_states.join(
        boundary_rows.filter("length(cut) = 0"), "chunk", "inner"
    )
    offsets = chunk_totals.select(
        "chunk",
        "file",
        F.row_number().over(file_window).alias("chunk_no"),
        sum_preceding("place").alias("first_piece"),
        sum_preceding("opened").alias("first_container"),
        (sum_preceding("bytes") + F.col("bytes")).alias("chunk_end"),
    )
    offset_lookup = LookupTable.of(offsets)
    return SplitRows(
        _with_file_offsets(boundary_rows, offset_lookup),
        _with_file_offsets(segments.filter(_IS_INNER_COMMA), offset_lookup),
    )


def _with_file_offsets(segments: DataFrame, offsets: LookupTable) -> DataFrame:
    """Convert chunk-relative indexes to file-relative indexes."""
    return offsets.join(segments, "chunk", "inner").selectExpr(
        "file",
        "chunk_no AS chunk",
        "chunk_end",
        "first_piece + place AS piece",
        "first_container + opened AS container",
        "string(text) AS text",
        "string(cut) AS cut",
        "place = 0 OR length(cut) = 0 AS at_edge",
    )


def _iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield chunks of consecutive fragments from the same file block, with commas restored."""
    files = batch["file"].to_numpy()
    blocks = batch["block"].to_numpy()
    size_buckets = (
        np.cumsum(pc.binary_length(batch["fragment"]).to_numpy() + 1) // chunk_bytes
    )
    ends = np.flatnonzero(np.diff(files) | np.diff(blocks) | np.diff(size_buckets)) + 1
    fragment_groups = pa.ListArray.from_arrays(
        [0, *ends, len(batch)], batch["fragment"].cast(pa.binary())
    )
    for start, data in zip(
        [0, *ends][: len(batch)], pc.binary_join(fragment_groups, b",")
    ):
        yield int(files[start]), int(blocks[start]), data.as_py() + b","


def _find_structural_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of unescaped quotes, brackets and commas, and quote parity at each."""
    is_structural = _IS_STRUCTURAL.take(data)
    backslashes = np.flatnonzero(data == ord("\\"))
    run_starts = np.maximum.accumulate(
        backslashes * (np.diff(backslashes, prepend=-2) > 1)
    )
    is_structural[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    positions = np.flatnonzero(is_structural)
    return positions, np.logical_xor.accumulate(data[positions] == ord('"'))


def _summarize_chunk(file: int, block: int, text: bytes, step: int) -> dict:
    data = np.frombuffer(text, np.uint8)
    positions, quote_parity = _find_structural_chars(data)
    depth_deltas = _DEPTH_DELTAS[data[positions]]
    return {
        "file": file,
        "block": block,
        "step": step,
        "data": text,
        "bytes": len(text),
        "quotes": int(quote_parity[-1:].sum()),
        "rise_from_outside": int(depth_deltas[~quote_parity].sum()),
        "rise_from_inside": int(depth_deltas[quote_parity].sum()),
    }


def _cut(chunk: int, data: bytes, in_string: bool, depth: int) -> pa.RecordBatch:
    text = np.frombuffer(data, np.uint8)
    positions, quote_parity = _find_structural_chars(text)
    positions = positions[(quote_parity == in_string) & (text[positions] != ord('"'))]
    depth_deltas = _DEPTH_DELTAS[text[positions]]
    # Opening and closing brackets both count as part of the inner nesting level.
    is_delimiter = depth + np.cumsum(depth_deltas) + (depth_deltas < 0) == 2
    split_points = positions[is_delimiter]
    indexes = np.arange(is_delimiter.sum() + 1)
    return pa.record_batch(
        {
            "chunk": np.full(len(indexes), chunk),
            "place": indexes,
            "opened": np.append(0, np.cumsum(depth_deltas[is_delimiter] > 0)),
            "text": _split_buffer(
                np.delete(text, split_points),
                np.append(split_points, len(text)) - indexes,
            ),
            "cut": _split_buffer(
                text[split_points], np.minimum(indexes + 1, len(split_points))
            ),
        }
    )


def _split_buffer(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)
