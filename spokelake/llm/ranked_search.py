"""Exact BM25 ranking of a corpus for many queries, with common subexpressions shared between them.

1. A single scan builds a materialized index of small segments and computes corpus statistics.
2. Query terms are grouped by the set of items that contain them, and mined into a sharing DAG.
3. Each task scores its segments using that DAG and keeps the top-k documents for every item.

Neither texts nor postings are shuffled, so a term that occurs in every document causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spokelake.functions.columns import sum_or_zero
from spokelake.functions.text import lower_ascii
from spokelake.llm.query_sharing import SharingDag
from spokelake.llm.tables import sanitise_text
from spokelake.llm.tasks import (
    to_binary_array,
    select_top_k,
    split_batches_by_bytes,
    to_bytes_and_offsets,
)
from spokelake.operators.frames import empty_dataframe, union_all
from spokelake.operators.ranks import top_per_key
from spokelake.shipping import Batches, map_batches
from spokelake.tables.table import Table
from spokelake.tables.transaction import prepare_load
from spokelake.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_and_cleanup,
)

# Matches runs of anything except ASCII control characters, whitespace and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte lookup table: lowercases A-Z, maps delimiters to 0 and leaves other bytes unchanged.
_TERM_BYTE_TABLE = np.array(
    [code * (code > 127 or chr(code).isalnum()) for code in bytes(range(256)).lower()],
    np.uint8,
)
_ACCUMULATOR_CELLS = 2**22
_HIT_COLUMNS = "item_id bigint, doc_id bigint, score bigint"
_SEGMENT_COLUMNS = """
    documents bigint, length bigint, terms array<binary>, holders array<bigint>,
    doc_ids binary, lengths binary, sizes binary, codes binary, counts binary"""


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores don't depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def norms(
        self, lengths: np.ndarray, documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length relative to the mean, in percent and damped by ``b``."""
        scaled = lengths.astype(object) * (self.b_percent * documents) // total_length
        return 100 - self.b_percent + scaled.astype(np.int64)

    def saturations(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factors, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class SearchSizeConfig:
    """Size limits for splitting up the work. None of them affects the result."""

    segment_bytes: int = 2 * 2**20
    batch_items: int = 4096
    batch_bytes: int = 4 * 2**20
    """A batch of items shares one DAG, one broadcast and one pass over the index."""
    vocabulary_bytes: int = 8 * 2**20
    """If the query terms fit within this size, all other terms are omitted from the index."""


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    sizes: SearchSizeConfig = SearchSizeConfig(),
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, ``rank``, ``doc_id`` and ``score`` > 0.

    Each item's terms are deduplicated, and ties are broken by ``doc_id``. Null and empty texts have
    no terms: such items return no rows, and such documents are excluded from the statistics. Rows
    with a null id are dropped. Duplicate documents are counted and ranked separately; items with
    the same id form one query. Columns other than the ids and ``text`` are ignored.
    """

    def index_and_rank() -> DataFrame:
        query_terms, query_bytes, num_batches = _extract_query_terms(items, sizes)
        is_small_vocabulary = query_bytes <= sizes.vocabulary_bytes
        vocabulary = (
            query_terms.select("term").distinct().toArrow()["term"]
            if is_small_vocabulary
            else None
        )
        index_df = _build_segments(documents, vocabulary, sizes.segment_bytes)
        segments, corpus_stats = materialize_with_metrics(
            index_df, **_corpus_stats_aggregates()
        )
        return _rank(segments, corpus_stats, query_terms, num_batches, k, bm25)

    return materialize_and_cleanup(documents.sparkSession, index_and_rank)


class SearchIndex:
    """A persistent index of all terms, for a corpus that is searched often or loaded incrementally.

    Segments store raw counts rather than weights, so loading one partition rewrites no others, and
    a search gives the same result as :func:`search` over the documents that it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sizes: SearchSizeConfig = SearchSizeConfig(),
    ) -> None:
        self.table = Table.create(
            spark, path, f"part string, {_SEGMENT_COLUMNS}", "part"
        )
        self._sizes = sizes

    def load(self, partition: str, documents: DataFrame) -> None:
        """Atomically overwrite a partition with the index of ``documents``, which may be empty."""
        segments = _build_segments(documents, None, self._sizes.segment_bytes)
        prepare_load(
            self.table, segments.withColumn("part", F.lit(partition)), partition
        ).commit()

    def search(
        self,
        items: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Run :func:`search` on partitions ``parts`` (default: all). No document text is read."""
        snapshot = self.table.snapshot()
        segments = (snapshot if parts is None else snapshot.only(parts)).read()
        corpus_stats = segments.agg(
            *(agg.alias(name) for name, agg in _corpus_stats_aggregates().items())
        ).first()

        def rank_documents() -> DataFrame:
            query_terms, _, num_batches = _extract_query_terms(items, self._sizes)
            return _rank(
                segments, corpus_stats.asDict(), query_terms, num_batches, k, bm25
            )

        return materialize_and_cleanup(self.table.spark, rank_documents)


def _corpus_stats_aggregates() -> dict[str, Column]:
    return {
        "documents": sum_or_zero("documents"),
        "total_length": sum_or_zero("length"),
    }


def _extract_query_terms(
    items: DataFrame, sizes: SearchSizeConfig
) -> tuple[DataFrame, int, int]:
    """Return the distinct (``item_id``, ``term``) pairs, their byte size and the batch count."""
    terms = F.explode(
        F.regexp_extract_all(lower_ascii(sanitise_text()), F.lit(TERM_PATTERN), 0)
    )
    query_terms, metrics = materialize_with_metrics(
        items.select(F.col("item_id").cast("long"), terms.alias("term"))
        .filter("item_id IS NOT NULL")
        .selectExpr("item_id", "binary(term) AS term")
        .distinct(),
        bytes=sum_or_zero(F.length("term") + 32),
        items=F.approx_count_distinct("item_id"),
    )
    batch_estimates = (
        metrics["bytes"] / sizes.batch_bytes,
        metrics["items"] / sizes.batch_items,
    )
    return query_terms, metrics["bytes"], math.ceil(max(1, *batch_estimates))


def _rank(
    segments: DataFrame,
    corpus_stats: dict[str, int],
    query_terms: DataFrame,
    num_batches: int,
    k: int,
    bm25: Bm25,
) -> DataFrame:
    term_groups = materialize(
        _group_shared_terms(
            query_terms,
            _compute_idf_weights(segments, corpus_stats["documents"]),
            num_batches,
        )
    )

    def top_k_per_item(hits: DataFrame) -> DataFrame:
        ranked = top_per_key(
            hits, ["item_id"], [F.col("score").desc(), "doc_id"], k, "rank"
        )
        return ranked.select("item_id", "rank", "doc_id", "score")

    results = [top_k_per_item(empty_dataframe(segments.sparkSession, _HIT_COLUMNS))]
    for batch_id in range(num_batches):
        if batch_groups := term_groups.filter(F.col("batch") == batch_id).collect():
            queries = _QueryBatch.of(batch_groups, bm25, **corpus_stats)
            results.append(
                materialize(top_k_per_item(_score_segments(segments, queries, k)))
            )
    return union_all(results)


def _build_segments(
    documents: DataFrame, vocabulary: pa.ChunkedArray | None, max_bytes: int
) -> DataFrame:
    """Build one row per segment: ``terms``, document frequencies (``holders``), forward index."""
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def index_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", max_bytes):
            yield _build_segment(
                batch["doc_id"].to_numpy(), batch["text"], broadcast_vocabulary.value
            )

    # The trailing space stops a text's last term from merging with the next text's first term.
    text = F.concat(sanitise_text(), F.lit(" ")).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text).filter(
        "doc_id IS NOT NULL"
    )
    return map_batches(texts, index_partition, _SEGMENT_COLUMNS)


def _build_segment(
    doc_ids: np.ndarray, texts: pa.Array, vocabulary: pa.ChunkedArray | None
) -> pa.RecordBatch:
    data, offsets = to_bytes_and_offsets(texts)
    data = _TERM_BYTE_TABLE.take(data)
    is_term_byte = data != 0
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    tokens = to_binary_array(
        data[is_term_byte], np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(starts, offsets))
    terms = tokens.dictionary
    codes = tokens.indices.to_numpy()
    in_vocabulary = np.ones(len(terms), bool)
    if vocabulary is not None:
        in_vocabulary = pc.is_in(terms, vocabulary).to_numpy(zero_copy_only=False)
    doc_indices = np.repeat(np.arange(len(doc_ids)), lengths)
    postings = (doc_indices << 32 | (np.cumsum(in_vocabulary) - 1)[codes])[
        in_vocabulary[codes]
    ]
    postings, term_freqs = np.unique(postings, return_counts=True)
    codes = postings.astype(np.int32)
    return pa.record_batch(
        {
            "documents": [int(np.count_nonzero(lengths))],
            "length": [len(starts)],
            "terms": pa.ListArray.from_arrays(
                [0, in_vocabulary.sum()], terms.filter(in_vocabulary)
            ),
            "holders": pa.array([np.bincount(codes)], pa.list_(pa.int64())),
            "doc_ids": [doc_ids.tobytes()],
            "lengths": [lengths.tobytes()],
            "sizes": [np.bincount(postings >> 32, minlength=len(doc_ids)).tobytes()],
            "codes": [codes.tobytes()],
            "counts": [term_freqs.astype(np.int32).tobytes()],
        }
    )


def _compute_idf_weights(segments: DataFrame, documents: int) -> DataFrame:
    """Return each ``term`` with its inverse document frequency, in thousandths, as ``weight``."""
    doc_freqs = segments.select(
        F.inline(F.arrays_zip("terms", "holders")).alias("term", "holders")
    )
    weight = F.floor(
        1000 * F.ln(F.lit(2.0 * documents + 2) / (2 * F.sum("holders") + 1))
    )
    return doc_freqs.groupBy("term").agg(weight.alias("weight"))


def _group_shared_terms(
    query_terms: DataFrame, weights: DataFrame, num_batches: int
) -> DataFrame:
    """Within each ``batch``, group the ``terms`` that occur in exactly the same ``items``."""
    batch = F.pmod(F.xxhash64("item_id"), F.lit(num_batches)).alias("batch")
    return (
        query_terms.groupBy(batch, "term")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .join(weights.filter("weight > 0"), "term")
        .groupBy("batch", "items")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    )


@dataclass(frozen=True)
class _QueryBatch:
    """The broadcast state that a task needs to score segments for one batch of items."""

    item_ids: np.ndarray
    terms: pa.Array
    weights: np.ndarray
    leaves: np.ndarray
    dag: SharingDag
    bm25: Bm25
    documents: int
    total_length: int

    @classmethod
    def of(
        cls, term_groups: list[Row], bm25: Bm25, documents: int, total_length: int
    ) -> _QueryBatch:
        item_ids = np.unique(np.concatenate([row.items for row in term_groups]))
        item_indices = (
            item_ids.searchsorted(row.items).tolist() for row in term_groups
        )
        dag = SharingDag.mine(item_indices, len(item_ids))
        entries = [
            (*entry, leaf)
            for leaf, row in enumerate(term_groups)
            for entry in row.terms
        ]
        terms, weights, leaves = zip(*entries)
        columns = pa.array(terms, pa.binary()), np.array(weights), np.array(leaves)
        return cls(item_ids, *columns, dag, bm25, documents, total_length)

    def scores(
        self, segment: pa.StructScalar
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document ids and their per-item scores, in chunks that fit the accumulators."""

        def read_array(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.frombuffer(segment[name].as_buffer(), dtype).astype(np.int64)

        doc_ids, term_freqs = read_array("doc_ids"), read_array("counts", np.int32)
        code_to_term_id = (
            pc.index_in(segment["terms"].values, self.terms).fill_null(-1).to_numpy()
        )
        term_ids = code_to_term_id[read_array("codes", np.int32)]
        doc_indices = np.repeat(np.arange(len(doc_ids)), read_array("sizes"))
        term_ids, doc_indices, term_freqs = (
            values[term_ids >= 0] for values in (term_ids, doc_indices, term_freqs)
        )
        norms = self.bm25.norms(
            read_array("lengths"), self.documents, self.total_length
        )
        impacts = self.weights[term_ids] * self.bm25.saturations(
            term_freqs, norms[doc_indices]
        )
        chunk_size = max(
            1, _ACCUMULATOR_CELLS // (self.dag.nodes + len(self.dag.inputs))
        )
        for start in range(0, len(doc_ids), chunk_size):
            chunk = slice(*doc_indices.searchsorted([start, start + chunk_size]))
            chunk_ids = doc_ids[start : start + chunk_size]
            leaves = self.leaves[term_ids[chunk]]
            yield chunk_ids, self.dag.sums(
                leaves, doc_indices[chunk] - start, impacts[chunk], len(chunk_ids)
            )


def _score_segments(segments: DataFrame, queries: _QueryBatch, k: int) -> DataFrame:
    """Return the top ``k`` documents for every item within each partition."""
    broadcast_queries = segments.sparkSession.sparkContext.broadcast(queries)

    def score_partition(batches: Batches) -> Batches:
        item_ids = broadcast_queries.value.item_ids
        top_hits = np.empty((0, 3), np.int64)
        thresholds = np.ones(len(item_ids), np.int64)
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            for doc_ids, scores in broadcast_queries.value.scores(segment):
                item_idx, doc_idx = np.nonzero(scores >= thresholds[:, None])
                candidates = np.column_stack(
                    [item_idx, doc_ids[doc_idx], scores[item_idx, doc_idx]]
                )
                top_hits = select_top_k([top_hits, candidates], k, thresholds)
        yield pa.record_batch(
            {
                "item_id": item_ids[top_hits[:, 0]],
                "doc_id": top_hits[:, 1],
                "score": top_hits[:, 2],
            }
        )

    return map_batches(segments.drop("holders"), score_partition, _HIT_COLUMNS)
