"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sorted by id and split into blocks, each with its own forward index and per-term minima
and maxima. Summed over a query's terms, these give an upper bound on any score in the block. A
query visits blocks in descending order of bound and stops once the bound is below its k-th score.

The blocks of an id range form a segment, which is built and stored once, so each vector is shuffled
once regardless of the number of queries. A query first searches the segment covering its own id.
The resulting k-th score is the pruning threshold for the other segments, and a segment that cannot
reach it is never loaded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokelake import storage
from spokelake.llm.tasks import (
    to_single_row_list,
    select_top_k,
    load_arrays,
    save_arrays,
)
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import top_per_key
from spokelake.shipping import Batches, map_batches
from spokelake.workspace import materialize_with_metrics, new_scratch_folder

SEGMENTS_PER_TASK = 64

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HIT_COLUMNS = "query_id bigint, vec_id bigint, score bigint"
_SEED_COLUMNS = f"segment bigint, batches bigint, hits array<struct<{_HIT_COLUMNS}>>"


def quantize_vector(column: str, scale: float) -> Column:
    """Quantize each component, of any magnitude, to ``floor(scale * x)``.

    Returns null if any component is null or not finite.
    """
    scaled = F.transform(column, lambda component: component.cast("double") * scale)
    # Larger doubles are already integers, and may overflow the long that ``floor`` returns.
    floors = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x)).otherwise(x)
    )
    return F.when(F.forall(scaled, lambda x: F.abs(x) < math.inf), floors)


def _saturating_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer-valued rows, clamped to the int64 range."""
    num_terms = min(left.shape[1], right.shape[1])
    left, right = left[:, :num_terms], right[:, :num_terms]
    doubles = [np.asarray(matrix, float) for matrix in (left, right)]
    if (
        num_terms
        * math.prod(float(np.abs(matrix).max(initial=0)) for matrix in doubles)
        < 2**52
    ):
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right).T)
        .clip(_LOWEST, _HIGHEST)
        .astype(np.int64)
    )


def _score_upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Return the score upper bound for each query and each row of per-term maxima and minima."""

    def interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.stack([first, second], axis=2).reshape(len(first), 2 * first.shape[1])

    split_by_sign = interleave(np.maximum(queries, 0), np.minimum(queries, 0))
    return _saturating_inner_products(split_by_sign, interleave(maxima, minima))


class BlockMaxIndex(NamedTuple):
    """Vectors sorted by id, with the maximum and minimum of each term in each block."""

    ids: np.ndarray
    forward: np.ndarray
    block_size: int
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> BlockMaxIndex:
        order = np.argsort(ids, kind="stable")
        block_starts = np.arange(0, len(ids), block_size)
        forward = vectors[order]
        extrema = (
            ufunc.reduceat(forward, block_starts) for ufunc in (np.maximum, np.minimum)
        )
        return cls(ids[order], forward, block_size, *extrema)

    def store(self, path: str) -> None:
        """Write the segment, plus a sidecar file with its segment-level maxima and minima."""
        start = np.arange(len(self.maxima))[:1]
        extrema = np.maximum.reduceat(self.maxima, start), np.minimum.reduceat(
            self.minima, start
        )
        save_arrays(f"{path}.extremes", *extrema)
        save_arrays(path, *self)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray | None = None,
    ) -> tuple[np.ndarray, int]:
        """Return the top ``k`` (query index, id, score) rows per query and the blocks-scored count.

        Scores below a query's entry in ``thresholds`` are pruned. Queries advance together through
        windows of blocks that double in size, so that in each window a block is scored against all
        queries that need it with one matrix product.
        """
        bounds = _score_upper_bounds(queries, self.maxima, self.minima)
        block_order = np.argsort(~bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, block_order, axis=1)
        thresholds = (
            np.full(len(queries), _LOWEST) if thresholds is None else thresholds.copy()
        )
        top_hits = np.empty((0, 3), np.int64)
        num_visited = 0
        num_scored = 0
        while True:
            window = slice(num_visited, 2 * num_visited + 1)
            # A block whose bound equals the k-th score may contain a tie with a smaller id.
            active_queries, window_offsets = np.nonzero(
                bounds[:, window] >= thresholds[:, None]
            )
            if not len(active_queries):
                return top_hits, num_scored
            blocks = block_order[active_queries, num_visited + window_offsets]
            candidates = [top_hits]
            by_block = np.argsort(blocks, kind="stable")
            for group in np.split(
                by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1
            ):
                block_queries = active_queries[group]
                start = blocks[group[0]] * self.block_size
                rows = slice(start, start + self.block_size)
                scores = _saturating_inner_products(
                    queries[block_queries], self.forward[rows]
                )
                is_not_self = ids[block_queries, None] != self.ids[rows]
                query, row = np.nonzero(
                    (scores >= thresholds[block_queries, None]) & is_not_self
                )
                hit_columns = [
                    block_queries[query],
                    self.ids[rows][row],
                    scores[query, row],
                ]
                candidates.append(np.column_stack(hit_columns))
                if sum(map(len, candidates)) > 8 * k * len(queries):
                    candidates = [select_top_k(candidates, k, thresholds)]
            top_hits = select_top_k(candidates, k, thresholds)
            num_visited = window.stop
            num_scored = num_scored + len(active_queries)


def search_segments(
    paths: Sequence[str],
    ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, int]:
    """Run :meth:`BlockMaxIndex.search` on stored segments; return hits and segments-loaded count."""
    bounds = {
        path: _score_upper_bounds(queries, *load_arrays(f"{path}.extremes")).max(
            axis=1, initial=_LOWEST
        )
        for path in paths
    }
    top_hits = np.empty((0, 3), np.int64)
    thresholds = thresholds.copy()
    num_loaded = 0
    for path in sorted(paths, key=lambda path: -bounds[path].mean()):
        if len(active_queries := np.flatnonzero(bounds[path] >= thresholds)):
            index = BlockMaxIndex(*load_arrays(path))
            hits, _ = index.search(
                ids[active_queries],
                queries[active_queries],
                k,
                thresholds[active_queries],
            )
            hits[:, 0] = active_queries[hits[:, 0]]
            top_hits = select_top_k([top_hits, hits], k, thresholds)
            num_loaded = num_loaded + 1
    return top_hits, num_loaded


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 64,
    segment_rows: int = 8192,
    batch_queries: int = 1024,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames have a ``vec_id`` and a ``vector`` of integer values of any magnitude. A query
    never matches its own id, and ties go to the smaller id. A score that overflows 64 bits raises
    an error only if it is part of the result.

    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded. Duplicate
    candidates are kept; queries are deduplicated by id, keeping the greatest vector.
    """
    spark = vectors.sparkSession
    folder = storage.qualify_path(spark, new_scratch_folder(spark))

    def build_and_search_segment(batches: Batches) -> Batches:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        # Sort by id so that every task attempt writes the same query batches.
        rows = pa.Table.from_batches(non_empty_batches).sort_by("id")
        segment = rows["segment"][0].as_py()
        query_rows = rows.filter(rows["is_query"])
        index = BlockMaxIndex.of(
            *_to_numpy_arrays(rows.filter(pc.invert(rows["is_query"]))), block_size
        )
        index.store(f"{folder}/segment-{segment}")
        hits = [_build_hits_batch(index.ids, np.empty((0, 3), np.int64))]
        for start in range(0, len(query_rows), batch_queries):
            ids, matrix = _to_numpy_arrays(query_rows.slice(start, batch_queries))
            thresholds = np.full(len(ids), _LOWEST)
            hits.append(
                _build_hits_batch(
                    ids, select_top_k([index.search(ids, matrix, k)[0]], k, thresholds)
                )
            )
            save_arrays(
                f"{folder}/queries-{segment}-{len(hits) - 1}", ids, matrix, thresholds
            )
        hits_column = to_single_row_list(pa.concat_batches(hits).to_struct_array())
        yield pa.record_batch(
            {"segment": [segment], "batches": [len(hits) - 1], "hits": hits_column}
        )

    def search_other_segments(batches: Batches) -> Batches:
        for work_item in (row for batch in batches for row in batch.to_pylist()):
            query_arrays = load_arrays(
                f"{folder}/queries-{work_item['segment']}-{work_item['batch']}"
            )
            paths = [
                f"{folder}/segment-{n}"
                for n in work_item["others"]
                if n != work_item["segment"]
            ]
            yield _build_hits_batch(
                query_arrays[0], search_segments(paths, *query_arrays, k)[0]
            )

    segments_df = map_batches(
        _partition_by_id_range(vectors, queries, segment_rows),
        build_and_search_segment,
        _SEED_COLUMNS,
    )
    group_id = F.expr(f"segment div {SEGMENTS_PER_TASK}")
    segments_df, metrics = materialize_with_metrics(
        segments_df, last_run=F.max(group_id)
    )
    segment_groups = LookupTable.of(
        segments_df.groupBy(group_id.alias("run")).agg(
            F.collect_list("segment").alias("others")
        )
    )
    work_items_df = (
        segments_df.filter("batches > 0")
        .selectExpr("segment", "explode(sequence(1, batches)) AS batch")
        .selectExpr("*", f"explode(sequence(0L, {metrics['last_run'] or 0})) AS run")
    )
    # Work items are tiny but expensive to process, so small partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = segment_groups.join(work_items_df, "run", "inner").repartition(
        num_partitions, "segment", "batch", "run"
    )
    hits_df = segments_df.select(F.inline("hits")).union(
        map_batches(partitioned_df, search_other_segments, _HIT_COLUMNS)
    )
    ranked_df = top_per_key(
        hits_df, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank"
    )
    overflow = F.when(
        F.col("score").isin(_LOWEST, _HIGHEST), F.raise_error("a score overflows")
    )
    score = overflow.otherwise(F.col("score")).alias("score")
    return ranked_df.select("query_id", "rank", "vec_id", score)


def _partition_by_id_range(
    vectors: DataFrame, queries: DataFrame, segment_rows: int
) -> DataFrame:
    """Range-partition candidates and queries by id, using the partition id as the ``segment``."""
    queries_df = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    candidates_df = _filter_valid_vectors(vectors).withColumn("is_query", F.lit(False))
    combined_df = candidates_df.union(queries_df.withColumn("is_query", F.lit(True)))
    numbered_df = combined_df.withColumn("row", F.monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(numbered_df, count=F.count("*"))
    partitioned_df = materialized_df.repartitionByRange(
        max(1, math.ceil(metrics["count"] / segment_rows)), "id", "row"
    )
    return partitioned_df.select(
        "id", "vector", "is_query", F.spark_partition_id().alias("segment")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("bigint(vec_id) AS id", "vector")
    return typed_df.filter(
        "id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the table's ids as an array and its vectors as a zero-padded matrix."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = pc.list_flatten(table["vector"]).to_numpy()
    num_terms = lengths.max(initial=1)
    matrix = np.zeros((len(lengths), num_terms), values.dtype)
    matrix[np.arange(num_terms) < lengths[:, None]] = values
    return table["id"].to_numpy(), matrix


def _build_hits_batch(ids: np.ndarray, hits: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"query_id": ids[hits[:, 0]], "vec_id": hits[:, 1], "score": hits[:, 2]}
    )
