"""Pack examples into training sequences, subject to token, segment and loss-token limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011):
each sequence greedily adds the example whose demand vector best aligns with its remaining capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.llm.tables import sanitise_text
from spokelake.llm.tasks import to_binary_array, split_batches_by_bytes
from spokelake.llm.tokens import BATCH_BYTES, broadcast_encoder
from spokelake.shipping import Batches, map_batches, ship_package
from spokelake.workspace import materialize_with_metrics

PIECE_COLUMNS = """
    doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"""

_SEGMENT_FIELDS = ("offset", "length", "loss_tokens", "doc_id", "start")


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    prompt: str | None = None,
    opening_tokens: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks that fit in a sequence.

    ``ids`` holds token ids as little-endian unsigned 32-bit integers. If ``prompt`` names a column,
    its tokens are prepended. Prompt tokens and the first ``opening_tokens`` of the text are masked
    from the loss, so a chunk's ``loss_tokens`` are always its trailing tokens. A null or empty text
    encodes to just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are chunked as usual.
    """
    chunker = _make_chunker(
        documents.sparkSession, tokenizer, end_id, limits, opening_tokens
    )
    return map_batches(_texts(documents, prompt), chunker, PIECE_COLUMNS)


def _texts(documents: DataFrame, prompt: str | None) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"),
        sanitise_text().alias("text"),
        (sanitise_text(prompt) if prompt else F.lit("")).alias("prompt"),
    )


def _make_chunker(
    spark: SparkSession,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    opening_tokens: int,
) -> Callable[[Batches], Batches]:
    get_encoder = broadcast_encoder(spark, tokenizer)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            prompt_ids, prompt_offsets = get_encoder().encode(batch["prompt"])
            prompt_lengths = np.diff(prompt_offsets)
            if len(prompt_ids):
                token_ids = np.insert(
                    token_ids, np.repeat(offsets[:-1], prompt_lengths), prompt_ids
                )
                offsets = offsets + prompt_offsets
            doc_lengths = np.diff(offsets)
            masked_lengths = prompt_lengths + opening_tokens
            row, start, length, loss_tokens = np.array(
                list(_iter_chunk_bounds(doc_lengths, masked_lengths, limits))
            ).T
            chunks = to_binary_array(
                token_ids, np.append(offsets[row] + start, len(token_ids))
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row),
                    start,
                    length,
                    loss_tokens,
                    doc_lengths[row],
                    chunks,
                ],
                ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids"],
            )

    return chunk_batches


def _iter_chunk_bounds(
    doc_lengths: np.ndarray, masked_lengths: np.ndarray, limits: SequenceLimits
):
    for row, (doc_length, loss_start) in enumerate(
        zip(doc_lengths.tolist(), masked_lengths.tolist())
    ):
        start = 0
        while start < doc_length:
            end = min(
                doc_length,
                start + limits.tokens,
                max(start, loss_start) + limits.loss_tokens,
            )
            yield row, start, end - start, max(0, end - max(start, loss_start))
            start = end


def pack_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each example in a pool, or -1 if it exceeds a limit.

    Demands and remaining capacity are normalized by the limits. Each dimension is weighted by the
    pool's mean demand, so the tightest constraint dominates. Examples with identical demands are
    grouped and scored once.
    """
    capacity = np.array(astuple(limits))
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    group_demands, group_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(group_ids, kind="stable")
    group_ends = np.cumsum(pending_counts)
    weighted_demands = group_demands * demands.mean(axis=0) / capacity**3.0
    group_lengths = group_demands[:, 0].copy()
    group_loss_tokens = group_demands[:, 2].copy()
    sequence_ids, offsets = np.full((2, len(lengths)), -1)
    sequence_id, remaining = 0, capacity.copy()
    while True:
        num_candidates = (
            group_lengths.searchsorted(remaining[0], "right") if remaining[1] else 0
        )
        fits = (pending_counts[:num_candidates] > 0) & (
            group_loss_tokens[:num_candidates] <= remaining[2]
        )
        if fits.any():
            best_group = np.where(
                fits, weighted_demands[:num_candidates] @ remaining, -1
            ).argmax()
            example_idx = order[group_ends[best_group] - pending_counts[best_group]]
            sequence_ids[example_idx], offsets[example_idx] = (
                sequence_id,
                capacity[0] - remaining[0],
            )
            pending_counts[best_group] -= 1
            remaining -= group_demands[best_group]
        elif remaining[1] < capacity[1]:
            sequence_id = sequence_id + 1
            remaining = capacity.copy()
        else:
            return sequence_ids, offsets


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and ``offset`` from its ``length`` and ``loss_tokens``.

    Examples are distributed round-robin, regardless of content, into pools of about ``pool_size``
    rows, and each pool is packed by one task. Sequence ids are unique but not consecutive. Ties are
    broken by row order. Null and negative demands are treated as 0. An example that exceeds a limit
    on its own gets nulls. Existing ``sequence_id`` and ``offset`` columns are replaced; all other
    columns pass through.
    """
    examples = examples.drop("sequence_id", "offset")
    demand_cols = [
        F.greatest(F.col(name).cast("long"), F.lit(0)).alias(name)
        for name in ("length", "loss_tokens")
    ]
    indexed_df, metrics = materialize_with_metrics(
        examples.select(
            F.struct("*").alias("example"),
            *demand_cols,
            F.monotonically_increasing_id().alias("row"),
        ),
        count=F.count("*"),
    )
    num_pools = max(1, math.ceil(metrics["count"] / pool_size))

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        sequence_ids, offsets = pack_by_dot_product(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        return pa.table(
            {
                "example": pool["example"],
                "sequence_id": pa.array(
                    (key[0].as_py() << 32) + sequence_ids, mask=sequence_ids < 0
                ),
                "offset": pa.array(offsets, mask=sequence_ids < 0),
            }
        )

    ship_package(examples.sparkSession)
    schema = StructType([indexed_df.schema["example"]]).add("sequence_id", "long")
    return (
        indexed_df.withColumn("pool", F.col("row") % num_pools)
        .repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema.add("offset", "long"))
        .select("example.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Combine packed chunks into one row per sequence, with padded ``ids`` and ordered ``segments``."""
    chunks = F.array_sort(F.collect_list(F.struct(*_SEGMENT_FIELDS, "ids")))
    token_ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed_df.groupBy("sequence_id").agg(
        F.rpad(token_ids, 4 * limits.tokens, pad_id.to_bytes(4, "little")).alias("ids"),
        F.transform(chunks, lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )


def build_training_sequences(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: SequenceLimits,
    prompt: str | None = None,
    opening_tokens: int = 0,
    pad_id: int = 0,
    pool_size: int = 1024,
) -> DataFrame:
    """Chunk, pack and assemble in a single pass, without shuffling or materializing token ids.

    The output schema matches :func:`assemble_sequences`. Each pool holds about ``pool_size``
    consecutive chunks from one task, so documents sorted by length pack better with :func:`pack`,
    which mixes them across pools.
    """
    chunker = _make_chunker(
        documents.sparkSession, tokenizer, end_id, limits, opening_tokens
    )

    def pack_pools(batches: Batches) -> Batches:
        pool = []
        for chunks in chunker(batches):
            pool.append(chunks)
            if sum(map(len, pool)) >= pool_size:
                yield _pack_pool(pa.concat_batches(pool), limits, pad_id)
                pool = []
        if pool:
            yield _pack_pool(pa.concat_batches(pool), limits, pad_id)

    segment_schema = ", ".join(f"{name} bigint" for name in _SEGMENT_FIELDS)
    schema = f"ids binary, segments array<struct<{segment_schema}>>"
    sequences_df = map_batches(_texts(documents, prompt), pack_pools, schema)
    return sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def _pack_pool(
    pool: pa.RecordBatch, limits: SequenceLimits, pad_id: int
) -> pa.RecordBatch:
    demands = (pool[name].to_numpy() for name in ("length", "loss_tokens"))
    sequence_ids, offsets = pack_by_dot_product(*demands, limits)
    padded = np.full((sequence_ids.max() + 1, limits.tokens), pad_id, "<u4")
    for sequence_id, offset, chunk in zip(sequence_ids, offsets, pool["ids"]):
        token_ids = np.frombuffer(chunk.as_buffer(), "<u4")
        padded[sequence_id, offset : offset + len(token_ids)] = token_ids
    segment_batch = pool.append_column("offset", pa.array(offsets)).select(
        _SEGMENT_FIELDS
    )
    segments = segment_batch.take(np.lexsort((offsets, sequence_ids))).to_struct_array()
    list_offsets = np.append(0, np.cumsum(np.bincount(sequence_ids)))
    token_ids = to_binary_array(
        padded.ravel(), np.arange(len(padded) + 1) * limits.tokens
    )
    return pa.record_batch(
        {"ids": token_ids, "segments": pa.ListArray.from_arrays(list_offsets, segments)}
    )
