"""Store a corpus as entropy-coded token ids, in independently verifiable and decodable blocks.

::

    frequencies.bin   frequency table shared by all blocks: one uint32 per token id
    part-<n>.ans      blocks of whole documents; files and blocks are sorted by doc_id
    blocks.parquet    block index: file, byte offset, size, first token offset and doc_id range

A block is little-endian and contains, in order: a header (magic, document count, lane count, word
count, CRC-32 of the decoded ids); the doc ids, token counts and null flags of its documents; the
coder checkpoint (one state per lane); the encoded words; and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import itertools
import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.llm import tasks
from spokelake.llm.ans import FrequencyTable
from spokelake.llm.tables import sanitise_text
from spokelake.llm.tokens import BATCH_BYTES, broadcast_encoder
from spokelake.operators.lookup import LookupTable
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import new_shared_path, materialize

MAGIC = b"ANS1"
BLOCKS_PER_TASK = 8

_HEADER = struct.Struct("<4s4I")
_BLOCK_COLUMNS = """
    part int, offset bigint, size bigint, start bigint, n_tokens bigint, n_documents bigint,
    first_doc_id bigint, last_doc_id bigint"""


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded token ids fail checksum validation."""


def encode_block(
    table: FrequencyTable, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    states, words = table.encode(token_ids)
    header = _HEADER.pack(
        MAGIC,
        len(doc_ids),
        len(states),
        len(words),
        zlib.crc32(token_ids.astype("<u4")),
    )
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        states.astype("<u8"),
        words.astype("<u4"),
    ]
    body = b"".join([header, *(values.tobytes() for values in arrays)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    table: FrequencyTable, block: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify and decode a block, returning its doc ids, token counts and token ids."""
    if (
        not block.startswith(MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError("the block's bytes fail their checksum")
    _, doc_count, lane_count, word_count, checksum = _HEADER.unpack_from(block)
    layout = zip(
        ("<i8", "<u4", "?", "<u8", "<u4"), (*[doc_count] * 3, lane_count, word_count)
    )
    arrays, offset = [], _HEADER.size
    for dtype, count in layout:
        arrays.append(np.frombuffer(block, dtype, count, offset).copy())
        offset += arrays[-1].nbytes
    doc_ids, lengths, is_null, states, words = arrays
    token_ids = table.decode(states, words, int(lengths.sum()))
    if zlib.crc32(token_ids) != checksum:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return pa.array(doc_ids, mask=is_null), lengths.astype(np.int64), token_ids


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**23,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``folder``, which must not exist.

    Texts are tokenized once, and the frequency table is built from all token ids. A null or empty
    text produces only ``end_id``, a document longer than ``block_tokens`` gets its own block, and
    empty input produces no blocks. Null doc ids sort first; rows with duplicate doc ids are all
    written, ordered by text hash. The block index is written last and marks the folder as complete.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    tokenized_df, id_dtype = _tokenize(documents, tokenizer_path, end_id)
    counts = _count_ids(tokenized_df, id_dtype)
    frequencies = FrequencyTable.from_counts(counts).frequencies
    storage.write_bytes(
        spark, f"{folder}/frequencies.bin", frequencies.astype("<u4").tobytes()
    )

    def write_partition(batches: Batches) -> Batches:
        blocks = _rebatch_into_blocks(batches, block_tokens * id_dtype.itemsize)
        if (first_block := next(blocks, None)) is None:
            return
        part = TaskContext.get().partitionId()
        table = _read_frequencies(folder)
        entries, offset, start = [], 0, 0
        with tasks.new_file(_part_path(folder, part)) as file:
            for block in itertools.chain([first_block], blocks):
                data, doc_offsets = tasks.to_bytes_and_offsets(block["ids"])
                ids, lengths = (
                    data.view(id_dtype),
                    np.diff(doc_offsets) // id_dtype.itemsize,
                )
                size = file.write(encode_block(table, block["doc_id"], lengths, ids))
                doc_id_range = pc.min_max(block["doc_id"]).as_py().values()
                entries.append(
                    (part, offset, size, start, len(ids), len(lengths), *doc_id_range)
                )
                offset, start = offset + size, start + len(ids)
        yield tasks.to_record_batch(entries, _BLOCK_COLUMNS)

    sort_keys = ("doc_id", "text_hash", "row")
    num_files = max(1, math.ceil(counts.sum() / file_tokens))
    sorted_df = tokenized_df.repartitionByRange(
        num_files, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks_df = materialize(
        map_batches(sorted_df.select("doc_id", "ids"), write_partition, _BLOCK_COLUMNS)
    )
    _with_global_offsets(blocks_df).write.parquet(f"{folder}/blocks.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A corrupt block fails the read with an error
    that gives its file and byte offset.
    """
    folder = storage.qualify_path(spark, folder)

    def decode_blocks(batches: Batches) -> Batches:
        table = _read_frequencies(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            path = _part_path(folder, entry["part"])
            with tasks.open_file(path) as file:
                block = file.read_at(entry["size"], entry["offset"])
            try:
                doc_ids, lengths, ids = decode_block(table, block)
            except ValueError as error:
                raise CorruptBlockError(
                    f"{path} at byte {entry['offset']}: {error}"
                ) from error
            offsets = np.append(0, np.cumsum(lengths))
            yield pa.record_batch(
                [
                    doc_ids,
                    entry["start"] + offsets[:-1],
                    lengths,
                    tasks.to_binary_array(ids, offsets),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    blocks_df = spark.read.schema(_BLOCK_COLUMNS).parquet(f"{folder}/blocks.parquet")
    partitioned_df = blocks_df.repartition(
        max(1, math.ceil(blocks_df.count() / BLOCKS_PER_TASK))
    )
    return map_batches(
        partitioned_df,
        decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _part_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:07d}.ans"


def _read_frequencies(folder: str) -> FrequencyTable:
    with tasks.open_file(f"{folder}/frequencies.bin") as file:
        return FrequencyTable(np.frombuffer(file.read(), "<u4"))


def _tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize each document, storing the ids in the narrowest dtype that fits the vocabulary."""
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(get_encoder().vocabulary_size, end_id + 1) <= 2**16 else "<u4"
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in tasks.split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            packed_ids = tasks.to_binary_array(ids.astype(id_dtype), offsets)
            yield batch.drop_columns("text").append_column("ids", packed_ids)

    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        sanitise_text().alias("text"),
    )
    schema = "doc_id bigint, text_hash bigint, row bigint, ids binary"
    path = new_shared_path(spark, "ids")
    map_batches(texts_df, tokenize_batches, schema).write.parquet(
        path, compression="zstd"
    )
    return spark.read.schema(schema).parquet(path), id_dtype


def _count_ids(tokenized_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count each token id. The result collected to the driver is bounded by the vocabulary size."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in tasks.split_batches_by_bytes(batches, "ids"):
            ids = tasks.to_bytes_and_offsets(batch["ids"])[0].view(id_dtype)
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_partition, "id bigint, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _rebatch_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds as many as fit in ``block_bytes`` of token ids."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*remainder, batch]) if remainder else batch
            *full_blocks, last_block = tasks.split_batches_by_bytes(
                [combined], "ids", block_bytes
            )
            yield from full_blocks
            remainder = [last_block]
    yield from remainder


def _with_global_offsets(blocks_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a per-file to a corpus-wide token offset.

    The unpartitioned window runs in a single task, but only processes one row per file.
    """
    totals_df = blocks_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    joined_df = LookupTable.of(
        totals_df.select("part", part_offset.alias("before"))
    ).join(blocks_df, "part")
    return joined_df.withColumn("start", F.col("start") + F.col("before")).drop(
        "before"
    )
